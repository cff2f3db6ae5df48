WITH lot AS (
    SELECT material, avg(operation_qty) AS size FROM @counted_bookings GROUP BY ALL
), step AS (
    SELECT material, (setup + if(labor_run_unit = 'H', labor_run, labor_run / 60)) / coalesce(size, base_qty) AS term
    FROM routing LEFT JOIN lot USING (material)
    LEFT JOIN @listed_rates AS rate ON routing.std_text_key IS NOT DISTINCT FROM rate.std_text_key
    WHERE material IS NOT NULL AND setup_unit IS DISTINCT FROM '#' AND burden_rate IS DISTINCT FROM 0
)
SELECT material, coalesce(sum(term) FILTER (NOT isnan(term)), 0) AS planned_hours_per_unit FROM step GROUP BY ALL
