WITH cells AS (
    SELECT host_id, source_ord, row_ord,
           unnest(['host_name', 'host_since', 'is_superhost', 'host_response_rate']) AS attribute,
           unnest([host_name, host_since::VARCHAR, is_superhost::VARCHAR, (host_response_rate + 0)::VARCHAR]) AS value
    FROM priced WHERE host_id IS NOT NULL
)
SELECT host_id, attribute, count(DISTINCT [value]) AS variant_count, count(*) AS row_count,
       count(*) FILTER (value IS DISTINCT FROM kept) AS differing_rows, bool_and(kept IS NULL) AS first_is_null
FROM (SELECT *, first_value(value) OVER (PARTITION BY host_id, attribute ORDER BY source_ord, row_ord) AS kept
      FROM cells)
GROUP BY host_id, attribute
HAVING variant_count > 1
