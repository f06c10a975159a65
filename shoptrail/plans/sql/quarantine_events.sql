WITH distinct_rows AS (
    SELECT *, count(*) AS copies FROM raw_events GROUP BY ALL
)
SELECT file_year, file_month, * EXCLUDE (file_year, file_month, copies),
    CASE
        WHEN event_time IS NULL THEN 'missing_event_time'
        WHEN product_id IS NULL THEN 'missing_product_id'
        WHEN category_id IS NULL THEN 'missing_category_id'
        WHEN price IS NULL OR isnan(price) THEN 'missing_price'
        WHEN user_id IS NULL THEN 'missing_user_id'
        WHEN user_session IS NULL THEN 'missing_user_session'
        WHEN brand IS NULL THEN 'missing_brand'
        WHEN category_code IS NULL THEN 'missing_category_code'
        WHEN month(event_time) <> file_month THEN 'wrong_month'
        WHEN copies > 1 THEN 'duplicate'
    END AS reason,
    if(reason = 'duplicate', copies - 1, copies) AS rejected_rows
FROM distinct_rows
WHERE reason IS NOT NULL
