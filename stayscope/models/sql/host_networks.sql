WITH RECURSIVE licences AS (
    SELECT DISTINCT host_id,
           translate(trim(license, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS licence
    FROM raw_listings WHERE host_id IS NOT NULL AND regexp_matches(as_text(license), '[0-9]')
), reached (host_id, origin) AS (
    SELECT host_id, host_id FROM raw_listings WHERE host_id IS NOT NULL
    UNION
    SELECT other.host_id, origin
    FROM reached JOIN licences own USING (host_id) JOIN licences other USING (licence)
), members AS (
    SELECT host_id, min(origin) AS network_id FROM reached GROUP BY host_id
), networks AS (
    SELECT network_id, count(DISTINCT host_id) AS network_hosts, count(DISTINCT id) AS network_listings
    FROM members JOIN raw_listings USING (host_id) GROUP BY network_id
)
SELECT * FROM members JOIN networks USING (network_id)
