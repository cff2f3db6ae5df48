SELECT min(row_seq) AS row_seq, period_key, from_oldest, material, price
FROM @period_purchases
WHERE material IS NOT NULL AND (price IS NOT NULL OR price_text IS NULL)
GROUP BY period_key, from_oldest, material, price_text, price
