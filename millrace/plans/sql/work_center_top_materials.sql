WITH yearly AS (
    SELECT work_center, year(end_ts)::INT AS work_year, material, sum(hours_worked) AS worked
    FROM labor WHERE work_center <> '#' AND material <> '#' AND end_ts IS NOT NULL
    GROUP BY ALL HAVING worked > 0
)
SELECT work_center, work_year,
       row_number() OVER (PARTITION BY work_center, work_year ORDER BY worked DESC, material)::INT AS load_rank,
       material, worked AS hours_worked, worked / sum(worked) OVER (PARTITION BY work_center, work_year) AS hours_share
FROM yearly QUALIFY load_rank <= 5
