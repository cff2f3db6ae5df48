SELECT material, period.period_key, level AS price, source.period_key AS source_period,
       (period.from_oldest - source.from_oldest)::INT AS periods_stale
FROM (SELECT DISTINCT period_key, from_oldest FROM @period_purchases) AS period
JOIN @price_levels AS source ON source.from_oldest <= period.from_oldest
WHERE material <> '#'
QUALIFY row_number() OVER (PARTITION BY material, period.period_key ORDER BY periods_stale) = 1
