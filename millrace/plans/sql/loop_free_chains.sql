-- Every chain of lines, one by one, from the assemblies that do not lead to a loop.
WITH RECURSIVE reach AS (
    SELECT * FROM @contained_materials
), line AS (
    SELECT * FROM @usable_lines
    WHERE material NOT IN (
        SELECT material FROM reach WHERE component IN (SELECT material FROM reach WHERE material = component)
    )
), chain AS (
    SELECT material, component, qty_per AS quantity, [component] AS route FROM line
    UNION ALL
    SELECT chain.material, line.component, quantity * qty_per, list_append(route, line.component)
    FROM chain JOIN line ON line.material = chain.component
)
SELECT * FROM chain
