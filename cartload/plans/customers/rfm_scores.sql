-- uses: buyer_measures
SELECT * EXCLUDE (r_edges, f_edges, m_edges),
       (4 - len([edge FOR edge IN r_edges IF edge < recency]))::INTEGER AS r_score,
       (1 + len([edge FOR edge IN f_edges IF edge < frequency]))::INTEGER AS f_score,
       (1 + len([edge FOR edge IN m_edges IF edge < (100 * monetary)::BIGINT]))::INTEGER AS m_score,
       concat(r_score, f_score, m_score) AS rfm_segment, r_score + f_score + m_score AS rfm_score
FROM (
    SELECT *, quantile_cont(recency, [0.25, 0.5, 0.75]) OVER () AS r_edges,
           quantile_cont(frequency, [0.25, 0.5, 0.75]) OVER () AS f_edges,
           quantile_cont((100 * monetary)::BIGINT, [0.25, 0.5, 0.75]) OVER () AS m_edges
    FROM buyer_measures
)
