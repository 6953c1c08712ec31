WITH newcomer AS (
    SELECT city, CASE WHEN city IN (SELECT city FROM loadable_cities) THEN 'success' ELSE 'failed' END AS status,
           unnest(['dim_listing', 'dim_host', 'dim_neighbourhood', 'fact_availability']) AS table_name
    FROM (SELECT city FROM city_sources ORDER BY source_ord DESC LIMIT 1)
), offers AS (
    SELECT 'dim_listing' AS table_name, city, source_ord, id::VARCHAR AS load_key FROM priced
    UNION ALL
    SELECT DISTINCT 'dim_host', city, source_ord, host_id::VARCHAR FROM priced
    UNION ALL
    SELECT 'dim_neighbourhood', city, 0, city || '/' || neighbourhood FROM dim_neighbourhood
    UNION ALL
    SELECT 'fact_availability', city, source_ord, listing_id || '/' || date FROM nights
), judged AS (
    SELECT table_name, o.city = n.city AS is_new,
           min(source_ord) FILTER (o.city <> n.city) OVER (PARTITION BY table_name, load_key) AS holder,
           NOT is_new AND (load_key IS NULL OR source_ord = holder) AS was_stored,
           is_new AND status = 'success' AS offered,
           offered AND (load_key IS NULL OR holder IS NULL) AS inserted
    FROM offers o JOIN newcomer n USING (table_name)
)
SELECT table_name, city, status,
       count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (offered) AS rows_offered,
       count(*) FILTER (inserted) AS rows_inserted, count(*) FILTER (was_stored OR inserted) AS rows_after
FROM newcomer LEFT JOIN judged USING (table_name)
GROUP BY ALL
