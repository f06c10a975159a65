SELECT product_id, count(DISTINCT category_id) AS brand_rows,
    count(DISTINCT kept_brand) AS kept_brands, count(DISTINCT brand) AS seen_brands
FROM (
    SELECT *, min(brand) OVER (PARTITION BY product_id, category_id) AS kept_brand
    FROM cleaned_events
)
GROUP BY product_id
ORDER BY brand_rows DESC, product_id
