-- Compares all pairs of names. DuckDB's levenshtein counts bytes, so the one edit is looked for directly.
WITH RECURSIVE name AS (
    SELECT vendor, count(*) AS row_count,
           translate(vendor, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ .,', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM vendor_history WHERE vendor IS NOT NULL GROUP BY vendor
), shortened AS (
    SELECT vendor, plain, [left(plain, i) || substr(plain, i + 2) FOR i IN range(length(plain))] AS less_one FROM name
), link AS (
    SELECT a.vendor, b.vendor AS other FROM shortened AS a, shortened AS b
    WHERE a.plain = b.plain OR list_contains(a.less_one, b.plain) OR list_contains(b.less_one, a.plain)
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.less_one, b.less_one)])
), connected AS (
    SELECT * FROM link
    UNION SELECT connected.vendor, link.other FROM connected JOIN link ON link.vendor = connected.other
)
SELECT own.vendor, own.row_count, first(peer.vendor ORDER BY peer.row_count DESC, peer.vendor) AS standard_name,
       count(*) AS group_size
FROM name AS own JOIN connected USING (vendor) JOIN name AS peer ON peer.vendor = other
GROUP BY own.vendor, own.row_count
