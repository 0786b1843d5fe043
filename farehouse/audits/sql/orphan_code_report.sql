WITH orphans AS (
    SELECT 'pulocationid' AS column_name, pulocationid AS code, *
    FROM raw_trips ANTI JOIN zone_lookup ON locationid = pulocationid
    UNION ALL
    SELECT 'dolocationid', dolocationid, * FROM raw_trips ANTI JOIN zone_lookup ON locationid = dolocationid
    UNION ALL
    SELECT 'payment_type', payment_type, * FROM raw_trips ANTI JOIN payment_types ON payment_type_id = payment_type
)
SELECT
    column_name,
    code,
    count(*) AS row_count,
    count(DISTINCT vendorid) AS vendor_count,
    min(source_year * 100 + source_month) AS first_year_month,
    max(source_year * 100 + source_month) AS last_year_month
FROM orphans
WHERE code IS NOT NULL
GROUP BY ALL
