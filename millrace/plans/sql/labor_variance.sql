WITH standard AS (
    SELECT material, operation AS step_no,
           avg(setup / if(lower(setup_unit) IN ('h', 'hr'), 1, 60)) AS setup_hours,
           avg(labor_run / if(lower(labor_run_unit) IN ('h', 'hr'), 1, 60) / nullif(base_qty, 0)) AS run
    FROM routing GROUP BY ALL HAVING setup_hours + run > 0
), step AS (
    SELECT *, (run IS NOT NULL)::INT AS counts, coalesce(setup_hours + run * quantity, 0) AS earned,
           coalesce(sum(counts * cost) OVER () / nullif(sum(counts * (worked - uncosted)) OVER (), 0), 0) AS rate
    FROM @booked_steps LEFT JOIN standard USING (material, step_no)
)
SELECT work_center, month_start, count(run) AS steps, sum(earned) AS earned_hours, sum(counts * worked) AS hours_worked,
       sum(counts * (cost + uncosted * rate)) AS labor_cost, sum((1 - counts) * worked) AS hours_without_standard,
       sum(counts * (earned - worked) * rate) AS efficiency_variance,
       sum(counts * ((worked - uncosted) * rate - cost)) AS rate_variance
FROM step GROUP BY ALL
