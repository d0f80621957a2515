WITH {{cards_and_attempts}},
texts AS (FROM fragments),
readings AS (
    SELECT fragment_id, category, price AS ruled,
           CASE WHEN written IS NULL THEN price WHEN period IS NULL THEN 0 ELSE written END AS amount,
           if(written IS NULL, payment_period, coalesce(period, 'on request')) AS paid
    FROM (
        {{page_prices}}
    ) LEFT JOIN (
        {{written_amounts}}
    ) USING (fragment_id)
),
listings AS (
    SELECT records.* REPLACE (usd.amount AS last_price_usd, usd.paid AS payment_period_usd,
                              idr.amount AS last_price_idr, idr.paid AS payment_period_idr),
           usd.amount <> usd.ruled OR idr.amount <> idr.ruled AS recovered
    FROM ({{listing_records}}) AS records
    JOIN attempts AS a USING (run_id, start_ord, page_no, link_pos)
    JOIN readings AS usd ON usd.fragment_id = usd_fragment_id AND usd.category = a.category
    JOIN readings AS idr ON idr.fragment_id = idr_fragment_id AND idr.category = a.category
    WHERE a.attempt = best
),
{{runs_and_sightings}},
latest AS (SELECT code, arg_max(recovered, run_id) AS changed FROM sightings GROUP BY code)
SELECT master.*, coalesce(changed, false) AS recovered
FROM ({{backfill_master}}) AS master LEFT JOIN latest USING (code)
