WITH rewritten AS (
    SELECT city, row_ord,
           unnest(['price', 'last_review', 'host_since', 'room_type', 'reviews_per_month', 'is_valid'])
               AS column_name,
           unnest([price::VARCHAR, last_review::VARCHAR, host_since::VARCHAR, room_type,
                   coalesce(reviews_per_month, 0)::VARCHAR, (room_type IS NOT NULL)::VARCHAR]) AS value
    FROM priced
), file_columns AS (
    SELECT city, unnest(listings_header || ['is_valid']) AS column_name,
           len(listings_header)::INT + 1 AS column_count
    FROM city_sources
), cells AS (
    SELECT *, as_number(value) AS number, as_integer(value) AS whole
    FROM (SELECT * FROM raw_cells SEMI JOIN priced USING (row_ord) ANTI JOIN rewritten USING (row_ord, column_name)
          UNION ALL
          SELECT * FROM rewritten SEMI JOIN file_columns USING (city, column_name))
), contents AS (
    SELECT city, list((column_name, value) ORDER BY column_name) AS content FROM cells GROUP BY city, row_ord
), shape AS (
    SELECT city, count(content) AS row_count, count(content) - count(DISTINCT content) AS duplicate_count
    FROM city_sources LEFT JOIN contents USING (city)
    GROUP BY city
)
SELECT city, column_name, row_count, column_count, duplicate_count,
       round_even((row_count - count(value)) / nullif(row_count, 0) * 100 * 100, 0) / 100 AS null_rate_pct,
       CASE WHEN row_count = 0 THEN 'text'
            WHEN count(number) = count(value) THEN 'numeric'
            WHEN count(*) FILTER (lower(value) IN ('true', 'false')) = row_count THEN 'boolean'
            ELSE 'text' END AS kind,
       CASE kind WHEN 'numeric' THEN min(number) END AS min_value,
       CASE kind WHEN 'numeric' THEN max(number) END AS max_value,
       CASE kind WHEN 'numeric' THEN avg(number) END AS mean_value,
       CASE WHEN count(whole) = count(value) THEN min(whole) END AS min_whole,
       CASE WHEN count(whole) = count(value) THEN max(whole) END AS max_whole
FROM file_columns JOIN shape USING (city) LEFT JOIN cells USING (city, column_name)
GROUP BY city, column_name, row_count, column_count, duplicate_count
