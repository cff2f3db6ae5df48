-- The purchases of real periods, with their amount as text and as a number, and their period's rank.
WITH bare AS (
    SELECT *, trim(replace(replace(price_text, '$', ''), ',', ''), ' ') AS amount
    FROM purchase_history WHERE regexp_full_match(period_key, '[0-9]{6}')
)
SELECT *, CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN amount::DOUBLE END AS price,
       dense_rank() OVER (ORDER BY right(period_key, 4), period_key) AS from_oldest,
       dense_rank() OVER (ORDER BY right(period_key, 4) DESC, period_key DESC) AS from_newest
FROM bare
