WITH text_columns AS (
    SELECT city, column_name
    FROM raw_cells JOIN header_columns USING (city, column_name)
    JOIN (SELECT city, count(*) AS row_count FROM raw_listings GROUP BY city) USING (city)
    GROUP BY city, column_name, row_count
    HAVING count(as_number(value)) < count(*) AND count(*) FILTER (lower(value) IN ('true', 'false')) < row_count
)
SELECT city, column_name, (row_number() OVER (PARTITION BY city, column_name ORDER BY min(row_ord)))::INT AS position,
       value AS sample_value
FROM raw_cells SEMI JOIN text_columns USING (city, column_name)
GROUP BY city, column_name, value
QUALIFY position <= 5
