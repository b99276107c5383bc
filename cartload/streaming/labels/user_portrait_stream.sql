-- uses: user_base_label_stream, user_order_score_stream, user_views, affinities, search_interests
WITH purchases AS (
    SELECT o.*, gender, age, zodiac_sign
    FROM user_order_score_stream o JOIN user_base_label_stream b ON b.uid = o.uid AND abs(b.ts_ms - o.ts_ms) <= 21600000
    WHERE EXISTS (FROM user_views v WHERE v.uid = o.uid AND abs(v.ts - o.ts_ms) <= 21600000)
    QUALIFY row_number() OVER (PARTITION BY o.uid ORDER BY o.ts_ms DESC, detail_id DESC) = 1
), behaviour AS (
    SELECT uid, last(judge_os ORDER BY ts, log_id) AS judge_os,
           last(v.search_item ORDER BY ts, log_id) FILTER (v.search_item IS NOT NULL) AS search_item
    FROM purchases JOIN user_views v USING (uid) WHERE ts <= ts_ms + 21600000 GROUP BY uid
), summed AS (
    SELECT uid, (epoch_ms(ts_ms) + INTERVAL 8 HOUR)::DATE AS ds, gender, age, zodiac_sign, judge_os, detail_id, tier, brand,
           [(slot_scores[i] + tier_scores[i] + brand_scores[i] + category_scores[i] + round(0.10 * coalesce(d.bands[i], 0), 3)
             + round(0.15 * coalesce(s.bands[i], 0), 3))::DECIMAL(6, 3) FOR i IN range(1, 7)] AS band_scores
    FROM purchases JOIN behaviour USING (uid) LEFT JOIN search_interests USING (search_item)
    LEFT JOIN affinities d ON d.signal = 'device:' || judge_os
    LEFT JOIN affinities s ON s.signal = 'search:' || interest
)
SELECT *, CASE WHEN list_max(band_scores) > 0
               THEN ['18-24', '25-29', '30-34', '35-39', '40-49', '50+'][list_position(band_scores, list_max(band_scores))] END AS age_band
FROM summed
