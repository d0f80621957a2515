WITH views AS (
    FROM fragments
    WHERE attempt BETWEEN 0 AND 20
    QUALIFY fragment_id = min(fragment_id) OVER (PARTITION BY run_id, url, currency, attempt)
)
SELECT run_id, url, attempt, usd.fragment_id AS usd_fragment_id, idr.fragment_id AS idr_fragment_id,
       idr.final_url, if(idr.final_url = url, 'Listed', 'Unlisted') AS listed, idr.title, idr.code,
       usd.price_text AS price_text_usd, idr.price_text AS price_text_idr
FROM views AS usd JOIN views AS idr USING (run_id, url, attempt)
WHERE usd.currency = 'USD' AND idr.currency = 'IDR'
