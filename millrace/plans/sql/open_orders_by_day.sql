WITH work_order AS (
    SELECT min(end_ts)::DATE AS opened, max(end_ts)::DATE AS closed
    FROM labor WHERE order_id <> '#' AND end_ts IS NOT NULL GROUP BY order_id
), calendar AS (
    SELECT unnest(generate_series(min(opened), max(closed), INTERVAL 1 DAY))::DATE AS work_date FROM work_order
)
SELECT work_date, count(*) FILTER (opened = work_date) AS started, count(*) FILTER (closed = work_date) AS finished,
       count(opened) AS open_orders
FROM calendar LEFT JOIN work_order ON work_date BETWEEN opened AND closed
GROUP BY work_date
