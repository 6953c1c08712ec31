WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT city, id, other_id, count(*) OVER (PARTITION BY city, id) >= 5 AS is_core
    FROM distances WHERE metres <= 200
), reached (city, id, origin) AS (
    SELECT city, id, id FROM neighbours WHERE is_core
    UNION
    SELECT n.city, n.id, origin
    FROM reached r JOIN neighbours n ON n.city = r.city AND n.other_id = r.id
    WHERE is_core AND origin < n.id
), members AS (
    SELECT n.city, n.id, is_core, min(origin) AS hotspot_id
    FROM neighbours n LEFT JOIN reached r ON r.city = n.city AND r.id = n.other_id
    GROUP BY ALL
)
SELECT city, id, CASE WHEN is_core THEN 'core' WHEN hotspot_id IS NULL THEN 'noise' ELSE 'border' END AS role,
       hotspot_id, nullif(count(hotspot_id) OVER (PARTITION BY city, hotspot_id), 0) AS hotspot_size
FROM members
