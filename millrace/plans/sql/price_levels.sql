SELECT material, period_key, from_oldest, median(price) AS level
FROM @period_purchases WHERE material IS NOT NULL AND price > 0 GROUP BY ALL
