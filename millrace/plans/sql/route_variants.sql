WITH stop AS (
    SELECT * FROM labor WHERE material <> '#' AND order_id <> '#' AND work_center <> '#' AND end_ts IS NOT NULL
    QUALIFY work_center IS DISTINCT FROM
            lag(work_center) OVER (PARTITION BY material, order_id ORDER BY end_ts, row_seq)
), work_order AS (
    SELECT material, string_agg(work_center, '>' ORDER BY end_ts, row_seq) AS path FROM stop GROUP BY material, order_id
), taken AS (
    SELECT material, path, count(*) AS orders FROM work_order GROUP BY ALL
)
SELECT *, orders / sum(orders) OVER (PARTITION BY material) AS order_share,
       row_number() OVER (PARTITION BY material ORDER BY orders DESC, path) AS variant_rank
FROM taken
