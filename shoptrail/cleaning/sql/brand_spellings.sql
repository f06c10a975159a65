SELECT brand, events,
    first(brand) OVER (PARTITION BY folded ORDER BY events DESC, brand) AS usual_spelling,
    count(*) OVER (PARTITION BY folded) AS spellings
FROM (
    SELECT brand, nfc_normalize(lower(trim(brand, ' '))) AS folded, count(*) AS events
    FROM cleaned_events
    GROUP BY brand
)
QUALIFY spellings > 1
