WITH distinct_rows AS (
    SELECT *, count(*) AS copies FROM raw_events GROUP BY ALL
), marked AS (
    SELECT *, (event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
        AND category_code IS NOT NULL AND brand IS NOT NULL AND NOT isnan(price)
        AND user_id IS NOT NULL AND user_session IS NOT NULL) IS TRUE AS complete,
        complete AND month(event_time) = file_month AS kept,
        if(event_type = 'purchase' AND NOT isnan(price), price, 0) AS revenue
    FROM distinct_rows
)
SELECT file_year, file_month,
    sum(copies)::BIGINT AS input_rows,
    sum(copies - 1)::BIGINT AS duplicate_rows,
    count(*) FILTER (NOT complete) AS incomplete_rows,
    count(*) FILTER (complete AND NOT kept) AS wrong_month_rows,
    count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (kept AND year(event_time) <> file_year) AS other_year_rows,
    coalesce(sum(revenue) FILTER (kept), 0) AS kept_revenue,
    coalesce(sum(revenue) FILTER (NOT kept), 0) AS lost_revenue
FROM marked
GROUP BY ALL
