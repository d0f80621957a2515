SELECT location, type_of_sale, count(*) AS n_plots, quantile_cont(per_are, 0.25) AS p25_usd,
       median(per_are) AS median_usd, quantile_cont(per_are, 0.75) AS p75_usd
FROM (
    SELECT *, lower(trim(payment_period_usd, ' ')) AS period,
           last_price_usd / if(period = 'are', 1, land_size_are) AS per_are
    FROM listing_master
)
WHERE listed = 'Listed' AND property_type = 'land' AND last_price_usd > 0
  AND (period = 'are' OR period = 'one time' AND land_size_are > 0)
GROUP BY ALL
