WITH RECURSIVE pass AS (
    SELECT material, count(*) AS prices, list(price) AS remaining, 0 AS passes
    FROM @period_purchases WHERE from_newest <= 5 AND material IS NOT NULL AND price IS NOT NULL GROUP BY material
    UNION ALL
    SELECT material, prices, inliers, passes + 1
    FROM (SELECT *, [p FOR p IN remaining
                     IF p BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9] AS inliers
          FROM (SELECT *, list_aggregate(remaining, 'quantile_cont', 0.25) AS q1,
                          list_aggregate(remaining, 'quantile_cont', 0.75) AS q3 FROM pass))
    WHERE len(inliers) < len(remaining)
)
SELECT material, prices, len(remaining) AS kept, passes, list_avg(remaining) AS actual_cost
FROM pass QUALIFY passes = max(passes) OVER (PARTITION BY material)
