WITH RECURSIVE line AS (
    SELECT DISTINCT material, component FROM @usable_lines
), content(end_product, material, steps) USING KEY (end_product, material) AS (
    SELECT material, component, 1 FROM line WHERE material NOT IN (SELECT component FROM line)
    UNION ALL
    SELECT DISTINCT content.end_product, line.component, content.steps + 1
    FROM content JOIN line USING (material)
    ANTI JOIN recurring.content AS seen ON seen.end_product = content.end_product AND seen.material = line.component
)
SELECT vendor, end_product, count(*) AS components, min(steps) AS min_depth
FROM content JOIN @current_vendors USING (material)
GROUP BY ALL
