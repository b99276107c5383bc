-- uses: consult_event_validation
SELECT product_id, dimension, (time_bucket(INTERVAL 10 SECOND, consult_time) + INTERVAL 8 HOUR)::VARCHAR AS stt,
       count(DISTINCT user_id) AS consult_users, count(DISTINCT user_id) FILTER (inquire_time IS NOT NULL) AS inquire_users,
       count(DISTINCT user_id) FILTER (inquired_same_day) AS same_day_inquire_users,
       count(DISTINCT user_id) FILTER (paid) AS pay_users, count(DISTINCT user_id) FILTER (paid_same_day) AS same_day_pay_users,
       coalesce(sum(e.pay_amount) FILTER (paid), 0)::DECIMAL(16, 2) AS pay_amount,
       coalesce(sum(e.pay_amount) FILTER (paid_same_day), 0)::DECIMAL(16, 2) AS same_day_pay_amount,
       coalesce(sum(e.pay_quantity) FILTER (paid), 0)::BIGINT AS pay_quantity,
       inquire_users / consult_users AS inquire_rate, same_day_inquire_users / consult_users AS same_day_inquire_rate
FROM (
    SELECT *, (inquire_time + INTERVAL 8 HOUR)::DATE = (consult_time + INTERVAL 8 HOUR)::DATE AS inquired_same_day,
           place_order_time IS NOT NULL AND pay_time IS NOT NULL AS paid,
           (pay_time + INTERVAL 8 HOUR)::DATE = (place_order_time + INTERVAL 8 HOUR)::DATE AS paid_same_day
    FROM consult_event_validation WHERE reject_reason IS NULL
) e
GROUP BY product_id, dimension, stt
