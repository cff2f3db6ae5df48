SELECT material, try_cast(operation AS TINYINT) AS operation, std_text_key, base_qty::FLOAT AS base_qty,
       setup::FLOAT AS setup, setup_unit, labor_run::FLOAT AS labor_run, labor_run_unit,
       coalesce(operation NOT BETWEEN -128 AND 127 OR base_qty::FLOAT::DOUBLE <> base_qty
                OR setup::FLOAT::DOUBLE <> setup OR labor_run::FLOAT::DOUBLE <> labor_run, false) AS lossy
FROM routing
