WITH lacking AS (
    SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
        string_split(category_code, '.')[1], string_split(category_code, '.')[2],
        string_split(category_code, '.')[3], string_split(category_code, '.')[4]
    FROM late_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
        AND category_code IS NOT NULL AND brand IS NOT NULL AND NOT isnan(price)
        AND user_id IS NOT NULL AND user_session IS NOT NULL
    EXCEPT
    SELECT * EXCLUDE (year, month, day) FROM cleaned_events
), december AS (
    SELECT *, event_time::DATE AS date_id, if(event_type = 'purchase', price + 0, 0) AS revenue,
        list_position(['view', 'cart', 'purchase'], event_type) AS step
    FROM (
        SELECT false AS expected, * FROM cleaned_events
        UNION ALL
        SELECT DISTINCT true, * FROM cleaned_events
        UNION ALL
        SELECT true, *, year(event_time), month(event_time), day(event_time) FROM lacking
    )
    WHERE year = 2019 AND month = 12
), price_sums AS (
    SELECT expected, product_id, category_id, brand, count(*) AS n,
        sum((price::VARCHAR::DECIMAL(24, 10) * 10000000000)::HUGEINT) AS units
    FROM (SELECT DISTINCT expected, product_id, category_id, brand, price FROM december)
    GROUP BY ALL
), points AS (
    SELECT expected, day(date_id) AS x1, dayofweek(date_id) AS x2, (x2 IN (0, 6))::INT AS x3,
        sum(revenue) AS y
    FROM december
    GROUP BY expected, date_id
), moments AS (
    SELECT expected, avg(y) AS mean_y, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3,
        var_pop(x1) AS a, covar_pop(x1, x2) AS b, covar_pop(x1, x3) AS c,
        var_pop(x2) AS e, covar_pop(x2, x3) AS f, var_pop(x3) AS i,
        covar_pop(x1, y) AS p, covar_pop(x2, y) AS q, covar_pop(x3, y) AS r
    FROM points
    GROUP BY ALL
), forecast AS (
    -- Cramer's rule, which holds where the fit is unique.
    SELECT expected, date_id, mean_y + (
        (p * (e * i - f * f) - b * (q * i - f * r) + c * (q * f - e * r)) * (day(date_id) - m1)
        + (a * (q * i - f * r) - p * (b * i - f * c) + c * (b * r - q * c))
            * (dayofweek(date_id) - m2)
        + (a * (e * r - q * f) - b * (b * r - q * c) + p * (b * f - e * c))
            * ((dayofweek(date_id) IN (0, 6))::INT - m3)
    ) / (a * (e * i - f * f) - b * (b * i - f * c) + c * (b * f - e * c)) AS amount
    FROM moments, (SELECT DATE '2020-01-01' + range::INT AS date_id FROM range(31))
), table_rows AS (
    -- Every row of every table, as its exact content and its inexact amount.
    SELECT 'predicted_revenue' AS table_name, expected, [date_id::VARCHAR] AS content, amount
    FROM forecast
    UNION ALL
    SELECT DISTINCT 'dim_date', expected, [date_id::VARCHAR], 0 FROM december
    UNION ALL
    SELECT DISTINCT 'dim_time', expected, [hour(event_time)::VARCHAR], 0 FROM december
    UNION ALL
    SELECT DISTINCT 'dim_category', expected,
        [category_id, category_level_1, category_level_2, category_level_3, category_level_4], 0
    FROM december
    UNION ALL
    SELECT 'dim_product', expected, [
        product_id, category_id, brand,
        (sign(units) * ((abs(units) + n * 50000000) // (n * 100000000)))::VARCHAR
    ], 0
    FROM price_sums
    QUALIFY row_number() OVER (PARTITION BY expected, product_id, category_id ORDER BY brand) = 1
    UNION ALL
    SELECT 'dim_event_type', range < 3, [(range % 3)::VARCHAR], 0 FROM range(6)
    UNION ALL
    SELECT 'fact_events', expected, [
        date_trunc('hour', event_time)::VARCHAR, user_id, user_session, product_id,
        step::VARCHAR, if(revenue = 0, '0', revenue::VARCHAR)
    ], 0
    FROM december
    UNION ALL
    SELECT 'fact_summary', expected, [
        product_id, count(*) FILTER (step = 1)::VARCHAR, count(*) FILTER (step = 2)::VARCHAR,
        count(*) FILTER (step = 3)::VARCHAR
    ], sum(revenue)
    FROM december
    GROUP BY expected, product_id
), compared AS (
    SELECT table_name, count(*) FILTER (NOT expected) AS held, count(*) FILTER (expected) AS due,
        if(max(amount) - min(amount) < 0.005, least(held, due), 0) AS matched
    FROM table_rows
    GROUP BY table_name, content
    UNION ALL
    SELECT unnest([
        'dim_date', 'dim_time', 'dim_category', 'dim_product', 'dim_event_type', 'fact_events',
        'fact_summary', 'predicted_revenue'
    ]), 0, 0, 0
)
SELECT table_name, sum(held)::BIGINT AS published_rows, sum(due)::BIGINT AS expected_rows,
    sum(due - matched)::BIGINT AS missing_rows, sum(held - matched)::BIGINT AS surplus_rows
FROM compared
GROUP BY table_name
