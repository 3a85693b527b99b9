-- uses: clean_reports, studied_chapters
SELECT *, export_value - re_export AS net_export, import_value - re_import AS net_import,
       net_export - net_import AS net_trade
FROM (
    SELECT year, product, geo_from, geo_to,
           coalesce(sum(value) FILTER (direction = 'import'), 0) AS import_value,
           coalesce(sum(value) FILTER (direction = 'export'), 0) AS export_value,
           coalesce(sum(value) FILTER (direction = 're-import'), 0) AS re_import,
           coalesce(sum(value) FILTER (direction = 're-export'), 0) AS re_export
    FROM clean_reports
    WHERE product = 'total' OR left(product, 2) IN (SELECT chapter FROM studied_chapters)
    GROUP BY ALL
)
