-- Each material with every component that a chain of lines leads to.
WITH RECURSIVE line AS (
    SELECT DISTINCT material, component FROM @usable_lines
), reach AS (
    SELECT * FROM line
    UNION SELECT reach.material, line.component FROM reach JOIN line ON line.material = reach.component
)
SELECT * FROM reach
