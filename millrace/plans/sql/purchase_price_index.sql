WITH level AS (
    SELECT * FROM @price_levels WHERE material <> '#'
), pair AS (
    SELECT own.period_key, own.level / earlier.level AS ratio
    FROM level AS own JOIN level AS earlier
      ON earlier.material = own.material AND earlier.from_oldest = own.from_oldest - 1
), link AS (
    SELECT period_key, from_oldest, count(ratio) AS matched_materials, coalesce(geomean(ratio), 1) AS link_ratio
    FROM (SELECT DISTINCT period_key, from_oldest FROM @period_purchases) LEFT JOIN pair USING (period_key)
    GROUP BY period_key, from_oldest
)
SELECT period_key, matched_materials, link_ratio, 100 * product(link_ratio) OVER (ORDER BY from_oldest) AS price_index
FROM link
