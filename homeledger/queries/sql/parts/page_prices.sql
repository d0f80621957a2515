-- Each page's price under the rules of each category.
SELECT fragment_id, currency, price_text, digits, period, category, {{category}} AS fetched_as,
       regexp_replace(digits, '[^0-9]', '', 'g') AS joined,
       if(contains(digits, '.') OR period IS NULL, NULL, TRY_CAST(joined AS BIGINT)) AS amount,
       coalesce(amount, 0) AS price,
       if(amount IS NULL, 'on request', period) AS payment_period
FROM (
    WITH texts AS (SELECT *, string_split(price_text, chr(10)) AS lines FROM fragments)
    SELECT *, 'sale' AS category, price_text AS digits, 'one time' AS period FROM texts
    UNION ALL
    SELECT *, 'rent', string_split(price_text, '/')[1],
           regexp_replace(
               string_split(lines[least(len(lines), 2)], '/')[2], {{outer_space}}, '', 'g')
    FROM texts
    UNION ALL
    SELECT *, 'land', string_split(lines[1], '/')[1],
           if(contains(lines[1], '/'), string_split(lines[1], '/')[2], 'one time')
    FROM texts
)
