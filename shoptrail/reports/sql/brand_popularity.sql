SELECT brand, count(*) AS events
FROM cleaned_events
GROUP BY brand
ORDER BY events DESC, brand
