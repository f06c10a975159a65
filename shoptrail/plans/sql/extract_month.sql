WITH cells AS (
    SELECT line_id, file_name, [
        nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cell
    FROM raw_lines
    WHERE file_name = '2020-Jan.csv'
), parsed AS (
    SELECT line_id, file_name,
        try_strptime(cell[1], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S UTC'])::TIMESTAMPTZ
            AS event_time,
        cell[2] AS event_type, cell[3] AS product_id, cell[4] AS category_id,
        cell[5] AS category_code, cell[6] AS brand,
        try_cast(regexp_extract(cell[7], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price,
        cell[8] AS user_id, cell[9] AS user_session, cell
    FROM cells
), kept AS (
    SELECT DISTINCT * EXCLUDE (line_id, cell) FROM parsed
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
        AND category_code IS NOT NULL AND brand IS NOT NULL AND NOT isnan(price)
        AND user_id IS NOT NULL AND user_session IS NOT NULL
        AND month(event_time) = 1
)
SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
    string_split(category_code, '.')[1] AS category_level_1,
    string_split(category_code, '.')[2] AS category_level_2,
    string_split(category_code, '.')[3] AS category_level_3,
    string_split(category_code, '.')[4] AS category_level_4,
    year(event_time)::INT AS year, month(event_time)::INT AS month, day(event_time)::INT AS day
FROM kept
