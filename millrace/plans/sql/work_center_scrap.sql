WITH step AS (
    SELECT *, quantity - lead(quantity) OVER (PARTITION BY material, order_id ORDER BY step_no) AS lost
    FROM @booked_steps QUALIFY lost IS NOT NULL
)
SELECT work_center, month_start, sum(quantity) AS units, sum(greatest(lost, 0)) AS scrapped_units,
       scrapped_units / units AS scrap_rate
FROM step GROUP BY work_center, month_start
