WITH RECURSIVE reach AS (
    SELECT * FROM @contained_materials
), looping AS (
    SELECT material FROM reach WHERE material = component
), node AS (
    SELECT id, CASE WHEN id IN (FROM looping) THEN 'in_loop'
                    WHEN id IN (SELECT component FROM reach JOIN looping USING (material)) THEN 'below_loop'
                    ELSE 'ok' END AS status
    FROM (SELECT material AS id FROM reach UNION SELECT component FROM reach)
), sound_line AS (
    SELECT material, component FROM @usable_lines JOIN node ON id = component WHERE status = 'ok'
), placed AS (
    SELECT id, 0 AS code FROM node WHERE status = 'ok'
    UNION SELECT component, code + 1 FROM placed JOIN sound_line ON material = id
)
SELECT id AS material, status, max(code) AS low_level_code FROM node LEFT JOIN placed USING (id) GROUP BY ALL
