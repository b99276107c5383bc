WITH parsed AS (
    SELECT message_id, TRY_CAST(payload AS JSON) AS event,
           [event ->> '$.consultTime', event ->> '$.inquireTime', event ->> '$.placeOrderTime', event ->> '$.payTime'] AS texts,
           [TRY_CAST(text AS TIMESTAMP) - INTERVAL 8 HOUR FOR text IN texts] AS times,
           CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN [strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') FOR text IN texts] IS DISTINCT FROM texts THEN 'bad_time'
                WHEN (event ->> '$.userId') IS NULL THEN 'no_user'
                WHEN texts[1] IS NULL THEN 'no_consult_time' END AS reject_reason
    FROM consult_events
)
SELECT message_id, reject_reason, typed.* EXCLUDE (message_id)
FROM parsed LEFT JOIN (
    SELECT message_id, event ->> '$.recordId' AS record_id, event ->> '$.userId' AS user_id, event ->> '$.productId' AS product_id,
           event ->> '$.dimension' AS dimension, times[1] AS consult_time, times[2] AS inquire_time, times[3] AS place_order_time,
           times[4] AS pay_time, TRY_CAST(event ->> '$.payAmount' AS DECIMAL(16, 2)) AS pay_amount,
           TRY_CAST(event ->> '$.payQuantity' AS INTEGER) AS pay_quantity,
           product_id IS DISTINCT FROM 'UNIDENTIFIED' AS product_identified
    FROM parsed WHERE reject_reason IS NULL
) typed USING (message_id)
