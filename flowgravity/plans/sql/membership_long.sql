SELECT geo_to_1 AS geo, CAST(left(heading, 4) AS INTEGER) AS year,
       regexp_extract(sheet_column, '^is_(.+)_[0-9]+$', 1) AS attribute,
       bool_or(coalesce(trim(cell, ' ') <> '', false)) AS member
FROM (
    SELECT *, first_value(cell) OVER sheet AS heading, row_number() OVER sheet AS line_no
    FROM membership_sheet UNPIVOT INCLUDE NULLS (cell FOR sheet_column IN (COLUMNS('^is_.+_[0-9]+$')))
    WINDOW sheet AS (PARTITION BY sheet_column ORDER BY row_no)
)
WHERE line_no > 1 AND geo_to_1 IS NOT NULL AND regexp_matches(heading, '^[0-9]{4}')
GROUP BY ALL
