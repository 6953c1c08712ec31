WITH items AS (
    SELECT city, id, document ->> '$.quote.currency' AS currency,
           unnest(json_extract(document, '$.quote.raw_price_line_items[*]')) AS item
    FROM (SELECT *, CASE WHEN json_valid(price_quote_raw) THEN price_quote_raw END::JSON AS document FROM homes)
), fields AS (
    SELECT city, id, currency, item ->> 'item_type' AS item_type, item ->> 'amount' AS amount
    FROM items WHERE json_type(item) <> 'NULL'
)
SELECT city, currency, item_type, count(*) AS item_count, count(DISTINCT id) AS listing_count,
       sum(as_number(amount)) AS total_amount, avg(as_number(amount)) AS avg_amount
FROM fields
GROUP BY ALL
