WITH grid AS (
    SELECT city, unnest((SELECT list(column_name) FROM (
        SELECT column_name FROM header_columns UNION SELECT column_name FROM required_columns))) AS column_name
    FROM city_sources
)
SELECT city, column_name, position,
       CASE WHEN position IS NULL THEN 'absent' WHEN count(value) = 0 THEN 'empty' ELSE 'filled' END AS state,
       count(value) AS filled_rows, column_name IN (SELECT * FROM required_columns) AS is_required,
       count(CASE state WHEN 'filled' THEN 1 END) OVER (PARTITION BY column_name) AS cities_filled
FROM grid LEFT JOIN header_columns USING (city, column_name) LEFT JOIN raw_cells USING (city, column_name)
GROUP BY city, column_name, position
