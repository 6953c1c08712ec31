WITH fields AS (
    SELECT 'raw_listings' AS table_name, city,
           unnest(['price', 'bedrooms', 'bathrooms', 'reviews_per_month', 'last_review', 'host_since',
                   'host_is_superhost', 'host_response_rate', 'room_type']) AS column_name,
           unnest([price, bedrooms, bathrooms, reviews_per_month, last_review, host_since,
                   host_is_superhost, host_response_rate, room_type]) AS field,
           unnest([as_money(price) IS NULL, as_number(bedrooms) IS NULL, as_number(bathrooms) IS NULL,
                   as_number(reviews_per_month) IS NULL, as_date(last_review) IS NULL,
                   as_date(host_since) IS NULL, as_flag(host_is_superhost) IS NULL,
                   as_percent(host_response_rate) IS NULL, as_room_type(room_type) IS NULL]) AS reads_null
    FROM raw_listings
    UNION ALL
    SELECT 'raw_calendar', city, unnest(['date', 'available', 'price']), unnest([date, available, price]),
           unnest([as_date(date) IS NULL, as_flag(available) IS NULL, as_money(price) IS NULL])
    FROM raw_calendar
), judged AS (
    SELECT *, as_text(field) IS NULL AS missing, reads_null AND NOT missing AS lost,
           count(*) OVER (PARTITION BY table_name, city, column_name, field) AS copies
    FROM fields
)
SELECT table_name, city, column_name, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (lost) AS lost_count, count(*) FILTER (NOT reads_null) AS parsed_count,
       first(field ORDER BY copies DESC, field) FILTER (lost) AS top_lost_value
FROM judged
GROUP BY ALL
