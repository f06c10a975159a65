SELECT product_id, category_id, seen.brand, seen.price, event_time AS last_seen,
    stored.price AS stored_price
FROM cleaned_events AS seen
LEFT JOIN stored_products AS stored USING (product_id, category_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, category_id ORDER BY event_time DESC, seen.price DESC, seen.brand
)
