WITH centred AS (
    SELECT *, ln(last_price_usd) AS x, median(x) OVER peers AS m, count(*) OVER peers AS n_peers
    FROM listing_master
    WHERE last_price_usd > 0
    WINDOW peers AS (PARTITION BY property_type, payment_period_usd, location)
),
spread AS (
    SELECT *, median(abs(x - m))
                  OVER (PARTITION BY property_type, payment_period_usd, location) AS d
    FROM centred
)
SELECT code, last_price_usd, exp(m) AS typical_price_usd, 0.6745 * (x - m) / d AS score, n_peers
FROM spread
WHERE n_peers >= 5 AND d > 0 AND abs(score) > 3.5
