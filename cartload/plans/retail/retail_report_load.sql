-- uses: brand_repeat_rate
SELECT * FROM brand_repeat_rate
