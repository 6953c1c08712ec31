WITH snapshots AS (
    SELECT id, snapshot_date, name, room_type, price FROM offer_updates WHERE id IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY id, snapshot_date)
), changes AS (
    SELECT * FROM snapshots
    QUALIFY (name, room_type, price) IS DISTINCT FROM
            lag((name, room_type, price)) OVER (PARTITION BY id ORDER BY snapshot_date)
)
SELECT id, (row_number() OVER timeline)::INT AS version, name, room_type, price, snapshot_date AS valid_from,
       lead(snapshot_date) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY snapshot_date)
