WITH booked AS (
    SELECT work_center, end_ts::DATE AS work_date, sum(hours_worked) AS worked
    FROM labor WHERE work_center <> '#' AND end_ts IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT work_center, unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS work_date
    FROM booked GROUP BY work_center
), daily AS (
    SELECT work_center, work_date, coalesce(worked, 0) AS hours_worked
    FROM calendar LEFT JOIN booked USING (work_center, work_date)
)
SELECT *, avg(hours_worked) OVER (PARTITION BY work_center ORDER BY work_date ROWS 27 PRECEDING) AS avg_28_days,
       sum(hours_worked) OVER (PARTITION BY work_center, year(work_date) ORDER BY work_date) AS year_to_date_hours
FROM daily
