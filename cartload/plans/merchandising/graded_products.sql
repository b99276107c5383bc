-- Product rows with their grade and revenue.
SELECT *, CASE WHEN score >= 85 THEN 'A' WHEN score >= 70 THEN 'B' WHEN score >= 50 THEN 'C' ELSE 'D' END AS grade,
       (price * sales_volume)::DECIMAL(16, 2) AS total_amount
FROM product_data
