WITH cells AS (
    FROM raw_events
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (event_type, product_id, category_code, brand))
), shares AS (
    SELECT make_date(file_year, file_month, 1) AS month_start, column_name, [cell] AS boxed,
        count(*) / sum(count(*)) OVER (PARTITION BY file_year, file_month, column_name) AS share
    FROM cells
    GROUP BY file_year, file_month, column_name, cell
), earlier AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, column_name, boxed,
        share AS old_share
    FROM shares
)
SELECT month_start, column_name,
    sum(abs(coalesce(share, 0) - coalesce(old_share, 0))) / 2 AS drift,
    count(*) FILTER (old_share IS NULL) AS new_values,
    count(*) FILTER (share IS NULL) AS gone_values
FROM shares
FULL JOIN earlier USING (month_start, column_name, boxed)
GROUP BY ALL
HAVING count(share) > 0 AND count(old_share) > 0
