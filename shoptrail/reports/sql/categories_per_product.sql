SELECT product_id, count(DISTINCT category_id) AS categories
FROM cleaned_events
GROUP BY product_id
ORDER BY categories DESC, product_id
