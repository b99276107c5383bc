-- uses: user_views, affinities, search_interests
SELECT uid, ts, judge_os, search_item, interest,
       [round(0.10 * x, 3)::DECIMAL(6, 3) FOR x IN coalesce(d.bands, [0, 0, 0, 0, 0, 0])] AS device_scores,
       [round(0.15 * x, 3)::DECIMAL(6, 3) FOR x IN coalesce(s.bands, [0, 0, 0, 0, 0, 0])] AS search_scores
FROM (
    SELECT uid, max(v.ts) AS ts, last(judge_os ORDER BY v.ts, log_id) AS judge_os,
           last(v.search_item ORDER BY v.ts, log_id) FILTER (v.search_item IS NOT NULL) AS search_item
    FROM user_views v GROUP BY uid
)
LEFT JOIN search_interests USING (search_item)
LEFT JOIN affinities d ON d.signal = 'device:' || judge_os
LEFT JOIN affinities s ON s.signal = 'search:' || interest
