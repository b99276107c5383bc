-- uses: retail_payment_lines, pay_success_stream
SELECT coalesce(b.id, s.order_detail_id) AS order_detail_id, b.payment_amount AS batch_amount, s.payment_amount AS stream_amount,
       CASE WHEN s.order_detail_id IS NULL THEN 'batch_only' WHEN b.id IS NULL THEN 'stream_only'
            WHEN batch_amount IS NOT DISTINCT FROM stream_amount THEN 'equal' ELSE 'different' END AS outcome
FROM retail_payment_lines b FULL JOIN pay_success_stream s ON s.order_detail_id = b.id
