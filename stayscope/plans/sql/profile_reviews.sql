WITH records AS (
    SELECT list_transform(
        [city, listing_id::VARCHAR, id::VARCHAR, date, reviewer_id::VARCHAR, reviewer_name, comments],
        lambda field: as_text(field)) AS fields
    FROM raw_reviews
), cells AS (
    SELECT unnest(fields) AS value,
           unnest(['city', 'listing_id', 'id', 'date', 'reviewer_id', 'reviewer_name', 'comments']) AS column_name
    FROM records
)
SELECT column_name, count(*) AS row_count, 7 AS column_count,
       row_count - (SELECT count(DISTINCT fields) FROM records) AS duplicate_count,
       round_even((row_count - count(value)) / row_count * 100 * 100, 0) / 100 AS null_rate_pct,
       CASE WHEN count(number) = count(value) THEN 'numeric'
            WHEN count(*) FILTER (lower(value) IN ('true', 'false')) = row_count THEN 'boolean'
            ELSE 'text' END AS kind,
       CASE kind WHEN 'numeric' THEN min(number) END AS min_value,
       CASE kind WHEN 'numeric' THEN max(number) END AS max_value,
       CASE kind WHEN 'numeric' THEN avg(number) END AS mean_value,
       CASE WHEN count(whole) = count(value) THEN min(whole) END AS min_whole,
       CASE WHEN count(whole) = count(value) THEN max(whole) END AS max_whole
FROM (SELECT *, as_number(value) AS number, as_integer(value) AS whole FROM cells)
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 0 AS row_count, 7 AS column_count, 0 AS duplicate_count, 'text' AS kind
FROM (DESCRIBE raw_reviews) WHERE NOT EXISTS (FROM records)
