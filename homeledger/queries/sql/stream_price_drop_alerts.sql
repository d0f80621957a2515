WITH RECURSIVE {{runs_and_sightings}},
prices AS (
    SELECT code, run_id, run_ts, payment_period_usd, last_price_usd AS price_usd,
           row_number() OVER (PARTITION BY code, payment_period_usd ORDER BY run_id) AS step
    FROM sightings
    WHERE listed = 'Listed' AND last_price_usd > 0
),
walk AS (
    SELECT *, NULL::BIGINT AS reference_price_usd, false AS alert, price_usd AS peak
    FROM prices WHERE step = 1
    UNION ALL
    SELECT prices.*, walk.peak, 10 * prices.price_usd::HUGEINT <= 9 * walk.peak::HUGEINT AS fell,
           if(fell, prices.price_usd, greatest(walk.peak, prices.price_usd))
    FROM walk JOIN prices USING (code, payment_period_usd)
    WHERE prices.step = walk.step + 1
)
SELECT code, run_id, run_ts, payment_period_usd, reference_price_usd, price_usd
FROM walk
WHERE alert
