-- Needs "texts", with fragment_id, currency and price_text. Of the digits beyond ASCII it knows the
-- full-width, Arabic-Indic, Persian and Devanagari ones.
WITH quotes AS (
    SELECT fragment_id,
           lower(translate(regexp_replace(price_text, '\p{Zs}', ' ', 'g'),
                           '０１２３４５６７８９٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९',
                           repeat('0123456789', 4))) AS plain,
           CASE currency WHEN 'USD' THEN regexp_extract(plain, '(?s)usd *(\d.*)', 1)
                         WHEN 'IDR' THEN regexp_extract(plain, '(?s)idr *(\d.*)', 1) END AS marked,
           -- A bar ends each run of digits, so that a group of exactly three can be asked for.
           regexp_extract(regexp_replace(coalesce(nullif(marked, ''), plain), '(\d+)', '\1|', 'g'),
                          '(?s)^(\d+\|(?:[.,]\d+\|| \d{3}\|)*) *(.*)', ['number', 'tail']) AS q,
           replace(q['number'], '|', '') AS number,
           regexp_extract(q['tail'], '^(k|thousand|m|mio|million|billion)([^\pL\pN_]|$)', 1) AS word,
           ltrim(q['tail'][length(word) + 1:], ' ') AS rest
    FROM texts
)
SELECT fragment_id, plain, number, rest,
       CASE WHEN word IN ('k', 'thousand') THEN 1000 WHEN word IN ('m', 'mio', 'million') THEN 1000000
            WHEN word = 'billion' THEN 1000000000 ELSE 1 END AS scale,
       regexp_extract(number, '[.,](\d\d?)$', 1) AS cents,
       regexp_replace(number, '\D', '', 'g') || repeat('0', 2 - length(cents)) AS hundredths,
       TRY(((hundredths::HUGEINT * scale + 50) // 100)::BIGINT) AS written
FROM quotes
WHERE NOT regexp_matches(rest, '^- *\d')
  AND (number SIMILAR TO '\d+([.,]\d\d?)?' OR number SIMILAR TO
       '\d{1,3}((,\d{3})+(\.\d\d?)?|(\.\d{3})+(,\d\d?)?|( \d{3})+([.,]\d\d?)?)')
