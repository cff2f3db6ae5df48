WITH summed AS (
    SELECT material, sum(hours_worked) AS worked FROM labor WHERE material <> '#' GROUP BY ALL HAVING worked > 0
), ranked AS (
    SELECT *, row_number() OVER by_hours AS hours_rank, sum(worked) OVER by_hours AS so_far,
           sum(worked) OVER () AS whole
    FROM summed WINDOW by_hours AS (ORDER BY worked DESC, material)
)
SELECT material, worked AS hours_worked, hours_rank, so_far / whole AS cumulative_share,
       CASE WHEN (so_far - worked) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - worked) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
