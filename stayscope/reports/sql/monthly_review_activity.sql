WITH months AS (
    SELECT city, date_trunc('month', as_date(date))::DATE AS month, count(DISTINCT id) AS review_count,
           count(DISTINCT listing_id) AS listing_count, count(DISTINCT reviewer_id) AS reviewer_count
    FROM raw_reviews WHERE id IS NOT NULL AND as_date(date) IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, coalesce(p.review_count, 0) AS prior_year_reviews
FROM months m LEFT JOIN months p ON p.city = m.city AND p.month + INTERVAL 12 MONTH = m.month
