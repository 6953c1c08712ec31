SELECT city, count(*) AS listing_count, count(DISTINCT host_id) AS host_count,
       100 * avg((held > 1)::INT) AS multi_listing_share_pct,
       100 * max(held) / count(*) AS top_host_share_pct,
       10000 * avg(held) / count(*) AS concentration_index
FROM (SELECT *, count(*) OVER (PARTITION BY city, host_id) AS held FROM homes WHERE host_id IS NOT NULL)
GROUP BY city
