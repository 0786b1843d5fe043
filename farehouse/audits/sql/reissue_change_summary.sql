WITH identities AS (
    SELECT
        delivery, source_year, source_month, trip_id,
        count(*) AS trips,
        sum(total_amount) AS revenue,
        list_sort(list({
            'passengers': passenger_count, 'rate': ratecodeid, 'flag': store_and_fwd_flag, 'payment': payment_type,
            'charges': [
                extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee
            ]
        })) AS versions
    FROM all_valid
    SEMI JOIN (SELECT * FROM latest_delivery WHERE delivery = 'reissue') USING (source_year, source_month)
    GROUP BY ALL
)
SELECT
    source_year,
    source_month,
    CASE WHEN earlier.trips IS NULL THEN 'insert'
         WHEN later.trips IS NULL THEN 'delete'
         WHEN earlier.versions IS NOT DISTINCT FROM later.versions THEN 'unchanged'
         ELSE 'update' END AS change_type,
    count(*) AS identity_count,
    coalesce(sum(earlier.trips), 0)::BIGINT AS rows_before,
    coalesce(sum(later.trips), 0)::BIGINT AS rows_after,
    coalesce(sum(earlier.revenue), 0) AS revenue_before,
    coalesce(sum(later.revenue), 0) AS revenue_after
FROM (SELECT * FROM identities WHERE delivery = 'first') AS earlier
FULL JOIN (SELECT * FROM identities WHERE delivery = 'reissue') AS later USING (source_year, source_month, trip_id)
GROUP BY ALL
