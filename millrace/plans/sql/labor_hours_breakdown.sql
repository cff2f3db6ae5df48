WITH booking AS (
    SELECT work_center, date_trunc('month', end_ts)::DATE AS month_start, coalesce(hours_worked, 0) AS worked,
           CASE WHEN coalesce(material, '#') = '#' OR coalesce(order_id, '#') = '#' THEN 'unassigned'
                WHEN NOT EXISTS (FROM burden_rates AS rate WHERE rate.std_text_key = labor.std_text_key) THEN 'unrated'
                WHEN NOT EXISTS (FROM burden_rates AS rate WHERE rate.std_text_key = labor.std_text_key
                                 AND burden_rate IS DISTINCT FROM 0) THEN 'overhead'
                ELSE 'direct'
           END AS kind
    FROM labor WHERE work_center IS NOT NULL AND end_ts IS NOT NULL
)
SELECT work_center, month_start,
       sum(if(kind = 'direct', worked, 0)) AS direct_hours, sum(if(kind = 'overhead', worked, 0)) AS overhead_hours,
       sum(if(kind = 'unrated', worked, 0)) AS unrated_hours,
       sum(if(kind = 'unassigned', worked, 0)) AS unassigned_hours
FROM booking GROUP BY ALL
