-- The typed rows and the star schema that the other statements build on.
WITH priced AS NOT MATERIALIZED (
    SELECT l.city, l.source_ord, row_ord, id, host_id,
           as_money(price) AS price,
           as_text(name) AS name,
           as_text(description) AS description,
           as_text(property_type) AS property_type,
           as_room_type(room_type) AS room_type,
           as_number(bedrooms) AS bedrooms,
           CASE WHEN list_contains(listings_header, 'bathrooms') IS NOT false
                THEN as_number(bathrooms) ELSE as_number(bath_digits) END AS bathrooms,
           CASE WHEN list_contains(listings_header, 'neighbourhood_cleansed') IS NOT false
                THEN as_text(neighbourhood_cleansed) ELSE as_text(neighbourhood) END AS neighbourhood,
           as_text(host_name) AS host_name,
           as_date(host_since) AS host_since,
           as_flag(host_is_superhost) AS is_superhost,
           as_percent(host_response_rate) AS host_response_rate,
           as_date(last_review) AS last_review,
           as_number(reviews_per_month) AS reviews_per_month,
           as_number(number_of_reviews) AS number_of_reviews,
           as_number(latitude) AS latitude,
           as_number(longitude) AS longitude,
           amenities, price_quote_raw
    FROM (SELECT *, regexp_extract(bathrooms_text, '[0-9.]+') AS bath_digits FROM raw_listings) l
    LEFT JOIN city_sources s ON s.city = l.city
    WHERE as_money(price) > 0
), homes AS NOT MATERIALIZED (
    SELECT * FROM priced WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, id ORDER BY row_ord) = 1
), located AS NOT MATERIALIZED (
    SELECT * FROM homes WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), distances AS NOT MATERIALIZED (
    SELECT a.city, a.id, b.id AS other_id, b.price AS other_price, a.room_type = b.room_type AS same_type,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS metres
    FROM located a JOIN located b ON a.city = b.city AND abs(a.latitude - b.latitude) < 0.01
), nights AS NOT MATERIALIZED (
    SELECT listing_id, as_date(date) AS date, as_flag(available) AS available, as_money(price) AS price,
           city, source_ord
    FROM raw_calendar
), night_updates AS NOT MATERIALIZED (
    SELECT listing_id, as_date(date) AS date, as_flag(available) AS available, as_money(price) AS price,
           city, update_id, batch_no, snapshot_date, scraped_at
    FROM calendar_updates
), offer_updates AS NOT MATERIALIZED (
    SELECT * REPLACE (as_text(name) AS name, as_room_type(room_type) AS room_type, as_money(price) AS price)
    FROM listing_updates
), dim_listing AS NOT MATERIALIZED (
    SELECT id, name, room_type, property_type, bedrooms, bathrooms, neighbourhood, host_id, city
    FROM priced
    QUALIFY id IS NULL OR source_ord = min(source_ord) OVER (PARTITION BY id)
), dim_host AS NOT MATERIALIZED (
    SELECT host_id, host_name, host_since, is_superhost, host_response_rate, city
    FROM priced
    QUALIFY row_number() OVER (
        PARTITION BY host_id, CASE WHEN host_id IS NULL THEN city END ORDER BY source_ord, row_ord) = 1
), dim_neighbourhood AS NOT MATERIALIZED (
    SELECT DISTINCT as_text(neighbourhood) AS neighbourhood, city FROM raw_neighbourhoods
), fact_availability AS NOT MATERIALIZED (
    SELECT listing_id, date, available, price, city
    FROM nights
    QUALIFY listing_id IS NULL OR date IS NULL
         OR source_ord = min(source_ord) OVER (PARTITION BY listing_id, date)
), listing_nights AS NOT MATERIALIZED (
    SELECT l.*, f.date, f.available, f.price FROM dim_listing l JOIN fact_availability f ON f.listing_id = l.id
), header_columns AS NOT MATERIALIZED (
    SELECT city, unnest(listings_header) AS column_name,
           generate_subscripts(listings_header, 1)::INT AS position, len(listings_header)::INT AS column_count
    FROM city_sources
), required_columns AS NOT MATERIALIZED (
    SELECT unnest(['id', 'name', 'host_id', 'host_name', 'host_since', 'host_is_superhost',
                   'host_response_rate', 'room_type', 'bedrooms', 'price', 'last_review',
                   'reviews_per_month']) AS column_name
), loadable_cities AS NOT MATERIALIZED (
    SELECT city FROM header_columns JOIN required_columns USING (column_name)
    GROUP BY city HAVING count(*) = (SELECT count(*) FROM required_columns)
), raw_cells AS NOT MATERIALIZED (
    SELECT city, row_ord, column_name, value
    FROM (UNPIVOT (SELECT city, row_ord, COLUMNS(* EXCLUDE (city, source_ord, row_ord))::VARCHAR FROM raw_listings)
          ON COLUMNS(* EXCLUDE (city, row_ord)) INTO NAME column_name VALUE value)
    WHERE as_text(value) IS NOT NULL
)
