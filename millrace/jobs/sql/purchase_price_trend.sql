WITH series AS (
    SELECT *, lead(price) OVER (PARTITION BY material ORDER BY from_oldest, row_seq) AS other
    FROM @distinct_prices ANTI JOIN frames ON period_key = part_number
)
SELECT period_key, material, round_even(price * 100, 0) / 100 AS buy_cost, other AS last_q_cost,
       CASE WHEN price IS NULL OR other IS NULL OR (price = 0 AND other = 0) THEN 0
            WHEN other = 0 THEN sign(price) * 'Infinity'::DOUBLE
            ELSE round_even((price - other) / other * 100, 0) / 100
       END AS delta_pct
FROM series
