SELECT city, id, room_type, price, count(*) OVER peers AS peer_count,
       quantile_cont(price, 0.25) OVER peers AS q1, quantile_cont(price, 0.75) OVER peers AS q3,
       q3 + 3 * (q3 - q1) AS upper_fence
FROM homes
WINDOW peers AS (PARTITION BY city, room_type)
QUALIFY price - upper_fence > 0.001
