WITH claims AS (
    SELECT 'dim_listing' AS table_name, id::VARCHAR AS load_key, source_ord, city FROM priced
    UNION ALL
    SELECT 'fact_availability', listing_id || '/' || date, source_ord, city FROM nights
), winners AS (
    SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY table_name, load_key ORDER BY source_ord, city) = 1
)
SELECT table_name, winners.city AS winner_city, claims.city AS loser_city,
       count(DISTINCT load_key) AS lost_keys, count(*) AS lost_rows
FROM claims JOIN winners USING (table_name, load_key)
WHERE claims.source_ord > winners.source_ord
GROUP BY ALL
