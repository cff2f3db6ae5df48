-- Tries the free fit and the two fits with one term at zero, and takes the allowed one with the least error.
WITH observation AS (
    SELECT material, operation::BIGINT AS step_no, sum(hours_worked) AS y, max(operation_qty) AS x
    FROM labor WHERE material <> '#' AND order_id <> '#' AND regexp_full_match(operation, '[0-9]{1,18}')
    GROUP BY material, step_no, order_id HAVING y > 0 AND x > 0
), fit AS (
    SELECT material, step_no, count(*) AS observations, unnest([1, 2, 3]) AS kind,
           unnest([regr_intercept(y, x), avg(y), 0]) AS setup,
           unnest([regr_slope(y, x), 0, sum(x * y) / sum(x * x)]) AS run
    FROM observation GROUP BY material, step_no HAVING count(*) >= 5 AND count(DISTINCT x) >= 2
)
SELECT material, step_no AS operation, observations,
       if(setup < 1e-9, 0, setup) AS setup_hours, if(run < 1e-9, 0, run) AS run_hours_per_unit
FROM fit JOIN observation USING (material, step_no)
WHERE setup >= 0 AND run >= 0
GROUP BY material, step_no, observations, kind, setup, run
QUALIFY row_number() OVER (PARTITION BY material, step_no ORDER BY sum(pow(y - setup - run * x, 2)), kind) = 1
