SELECT material, count(*) AS orders, quantile_cont(span, 0.5) AS median_days, quantile_cont(span, 0.9) AS p90_days,
       max(span) AS max_days
FROM (SELECT material, greatest(date_sub('day', start_ts, finish_ts), 1) AS span FROM @work_orders)
GROUP BY ALL
