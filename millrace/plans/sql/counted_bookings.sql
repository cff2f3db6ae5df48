-- Each direct booking, once per rate of its text key that is not zero.
SELECT labor.*
FROM labor LEFT JOIN @listed_rates AS rate ON labor.std_text_key IS NOT DISTINCT FROM rate.std_text_key
WHERE material IS DISTINCT FROM '#' AND order_id IS DISTINCT FROM '#' AND burden_rate IS DISTINCT FROM 0
