WITH offers AS (
    SELECT 'dim_listing' AS table_name, city, id IS NULL AS null_key FROM priced
    UNION ALL SELECT 'dim_host', city, host_id IS NULL FROM priced GROUP BY city, host_id
    UNION ALL SELECT 'dim_neighbourhood', city, neighbourhood IS NULL FROM dim_neighbourhood
    UNION ALL SELECT 'fact_availability', city, listing_id IS NULL OR date IS NULL FROM nights
), held AS (
    SELECT 'dim_listing' AS table_name, city, count(*) AS held_rows FROM dim_listing GROUP BY city
    UNION ALL SELECT 'dim_host', city, count(*) FROM dim_host GROUP BY city
    UNION ALL SELECT 'dim_neighbourhood', city, count(*) FROM dim_neighbourhood GROUP BY city
    UNION ALL SELECT 'fact_availability', city, count(*) FROM fact_availability GROUP BY city
)
SELECT table_name, city, coalesce(held_rows, 0) AS rows_before, count(*) AS rows_offered,
       count(*) FILTER (null_key) AS rows_inserted, rows_before + rows_inserted AS rows_after
FROM offers LEFT JOIN held USING (table_name, city)
GROUP BY table_name, city, held_rows
