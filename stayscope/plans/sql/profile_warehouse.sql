WITH stored AS (
    SELECT 'dim_listing' AS table_name, to_json(t) AS fields FROM dim_listing t
    UNION ALL SELECT 'dim_host', to_json(t) FROM dim_host t
    UNION ALL SELECT 'dim_neighbourhood', to_json(t) FROM dim_neighbourhood t
    UNION ALL SELECT 'fact_availability', to_json(t) FROM fact_availability t
), declared AS (
    SELECT table_name, unnest(names) AS column_name, len(names)::INT AS width FROM (VALUES
        ('dim_listing',
         ['id', 'name', 'room_type', 'property_type', 'bedrooms', 'bathrooms', 'neighbourhood', 'host_id', 'city']),
        ('dim_host', ['host_id', 'host_name', 'host_since', 'is_superhost', 'host_response_rate', 'city']),
        ('dim_neighbourhood', ['neighbourhood', 'city']),
        ('fact_availability', ['listing_id', 'date', 'available', 'price', 'city'])
    ) AS t(table_name, names)
), cells AS (
    SELECT *, fields ->> column_name AS value,
           CASE WHEN column_name IN ('host_since', 'is_superhost', 'date', 'available') THEN 'other'
                WHEN regexp_matches(column_name, 'id$|rooms|rate|price') THEN 'numeric' ELSE 'text' END AS kind,
           if(kind = 'numeric', try_cast(value AS DOUBLE), NULL) AS number,
           if(column_name LIKE '%id', try_cast(value AS BIGINT), NULL) AS whole
    FROM declared LEFT JOIN stored USING (table_name)
)
SELECT table_name, column_name, kind, count(fields) AS row_count, max(width) AS column_count,
       count(fields) - count(DISTINCT fields) AS duplicate_count,
       round_even((count(fields) - count(value)) / nullif(count(fields), 0) * 100 * 100, 0) / 100 AS null_rate_pct,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       min(whole) AS min_whole, max(whole) AS max_whole,
       if(kind = 'text', least(count(DISTINCT value), 5), NULL)::INT AS sample_count
FROM cells GROUP BY table_name, column_name, kind
