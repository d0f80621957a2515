WITH fragments AS (SELECT * FROM price_texts)
SELECT * FROM (
    {{recovered_prices}}
)
