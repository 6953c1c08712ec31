WITH snapshots AS (
    SELECT city, snapshot_date, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS previous
    FROM listing_updates GROUP BY city, snapshot_date
), states AS (
    SELECT city, s.snapshot_date, id, bool_or(u.snapshot_date = s.snapshot_date) AS present,
           bool_or(u.snapshot_date IS NOT DISTINCT FROM previous) AS in_previous,
           bool_or(u.snapshot_date < s.snapshot_date) AS in_earlier
    FROM snapshots s JOIN listing_updates u USING (city)
    GROUP BY ALL
)
SELECT city, snapshot_date, count(id) FILTER (present) AS active_listings,
       count(id) FILTER (present AND in_previous) AS retained,
       count(id) FILTER (present AND in_earlier AND NOT in_previous) AS returned,
       count(id) FILTER (present AND NOT in_earlier) AS first_seen,
       count(id) FILTER (in_previous AND NOT present) AS removed
FROM states
GROUP BY ALL
