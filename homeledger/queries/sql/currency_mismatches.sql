WITH {{runs_and_sightings}},
rates AS (
    SELECT *, if(least(last_price_usd, last_price_idr) > 0, last_price_idr / last_price_usd, NULL)
                  AS implied_rate,
           median(implied_rate) OVER (PARTITION BY run_id) AS run_rate
    FROM sightings
)
SELECT run_id, code,
       CASE WHEN (last_price_usd > 0) <> (last_price_idr > 0) THEN 'one_sided'
            WHEN payment_period_usd <> payment_period_idr THEN 'period'
            WHEN implied_rate < 0.9 * run_rate OR implied_rate > 1.1 * run_rate THEN 'rate'
       END AS problem,
       implied_rate, run_rate
FROM rates
WHERE problem IS NOT NULL
