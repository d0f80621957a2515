WITH prices AS (
    {{page_prices}}
),
texts AS (FROM fragments),
numbers AS (
    SELECT fragment_id, url, plain, written AS recovered_price
    FROM (
        {{written_amounts}}
    ) JOIN texts USING (fragment_id)
    WHERE NOT regexp_matches(rest, '^((to|years?|bn?|rb|ribu|jt|juta|miliar)(\PL|$)|[-–][a-z ]{0,5}\d)')
      AND (scale = 1 OR cents <> '' OR number SIMILAR TO '\d+')
)
SELECT fragment_id, url, currency, price, recovered_price,
       CASE WHEN regexp_matches(price_text, '[０-９٠-٩]') THEN 'wide_digits'
            WHEN regexp_matches(plain, '\d ?(k|thousand|m|mio|million|billion)\b') THEN 'magnitude'
            WHEN contains(digits, '.') THEN 'dot'
            WHEN TRY_CAST(joined AS BIGINT) = recovered_price THEN 'no_period'
            ELSE 'glued_digits' END AS fault
FROM prices JOIN numbers USING (fragment_id)
WHERE category = fetched_as AND price <> recovered_price
