SELECT material, component, sum(quantity) AS total_qty, min(len(route))::INT AS min_depth,
       max(len(route))::INT AS max_depth, component NOT IN (SELECT material FROM @usable_lines) AS is_leaf
FROM @loop_free_chains
GROUP BY material, component
