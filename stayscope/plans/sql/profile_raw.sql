WITH contents AS (
    SELECT row_ord, list((column_name, value) ORDER BY column_name) AS content FROM raw_cells GROUP BY row_ord
), shape AS (
    SELECT city, count(row_ord) AS row_count,
           count(row_ord) - count(DISTINCT {content: content}) FILTER (row_ord IS NOT NULL) AS duplicate_count
    FROM city_sources LEFT JOIN raw_listings USING (city) LEFT JOIN contents USING (row_ord)
    GROUP BY city
), typed AS (
    SELECT *, as_number(value) AS number, as_integer(value) AS whole FROM raw_cells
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
FROM header_columns JOIN shape USING (city) LEFT JOIN typed USING (city, column_name)
GROUP BY city, column_name, row_count, column_count, duplicate_count
