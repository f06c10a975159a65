WITH cells AS (
    SELECT line_id, file_name, [
        nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cell
    FROM raw_lines
    WHERE line NOT IN ('', 'event_time,event_type,product_id,category_id,category_code,'
        || 'brand,price,user_id,user_session')
), parsed AS (
    SELECT line_id, file_name,
        try_strptime(cell[1], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S UTC'])::TIMESTAMPTZ
            AS event_time,
        cell[2] AS event_type, cell[3] AS product_id, cell[4] AS category_id,
        cell[5] AS category_code, cell[6] AS brand,
        try_cast(regexp_extract(cell[7], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price,
        cell[8] AS user_id, cell[9] AS user_session, cell
    FROM cells
)
SELECT * EXCLUDE (cell),
    len(cell) <> 9
        OR (cell[1] IS NOT NULL AND event_time IS NULL)
        OR (cell[7] IS NOT NULL AND price IS NULL) AS malformed
FROM parsed
