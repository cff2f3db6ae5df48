WITH purchase AS (
    SELECT row_seq, material, price FROM @period_purchases WHERE price IS NOT NULL
), quartile AS (
    SELECT material, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM purchase GROUP BY ALL
)
SELECT row_seq, material, price, q1, q3 FROM purchase JOIN quartile USING (material)
WHERE price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
