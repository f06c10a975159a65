SELECT category_code, count(*) AS events,
    string_split(category_code, '.')[1] AS category_level_1,
    string_split(category_code, '.')[2] AS category_level_2,
    string_split(category_code, '.')[3] AS category_level_3,
    string_split(category_code, '.')[4] AS category_level_4
FROM raw_events
GROUP BY category_code
