SELECT *, right(period_key, 4) || left(period_key, 2) AS by_time
FROM vendor_history WHERE regexp_full_match(period_key, '[0-9]{6}') AND vendor IS NOT NULL AND material <> '#'
