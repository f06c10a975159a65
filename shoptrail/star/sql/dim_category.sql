SELECT DISTINCT category_id, category_level_1, category_level_2, category_level_3, category_level_4
FROM cleaned_events
