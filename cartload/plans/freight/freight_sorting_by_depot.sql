-- uses: freight_depot_events, depot_regions, run_day_spans
SELECT recent_days, org_id, org_name, if(is_hub, region_name, parent_name) AS city_name,
       if(is_hub, parent_name, grandparent_name) AS province_name, count(*) AS sort_count
FROM freight_depot_events
JOIN run_day_spans ON dt BETWEEN first_day AND last_day
LEFT JOIN depot_regions USING (org_id)
WHERE event_kind = 'sort'
GROUP BY ALL
