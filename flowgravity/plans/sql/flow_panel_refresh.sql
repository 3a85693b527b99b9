-- uses: report_store_upsert, studied_chapters, flow_panel_build
-- Every flow reconciled afresh from the merged reports, beside the panel of the archive.
WITH net AS (
    SELECT year, product, geo_from, geo_to,
           sum(CASE direction WHEN 'export' THEN value WHEN 're-export' THEN -value END) AS sent,
           sum(CASE direction WHEN 'import' THEN value WHEN 're-import' THEN -value END) AS received
    FROM report_store_upsert
    WHERE (product = 'total' OR left(product, 2) IN (SELECT chapter FROM studied_chapters))
      AND year BETWEEN 2000 AND 2019 AND 'WLD' NOT IN (geo_from, geo_to)
    GROUP BY ALL
)
SELECT year, product, geo_from, geo_to, coalesce(value, 0) AS old_value,
       coalesce((exported + imported) / 2, exported, imported, 0) AS new_value
FROM (SELECT year, product, geo_from, geo_to, nullif(sent, 0) AS exported FROM net)
LEFT JOIN (SELECT year, product, geo_to AS geo_from, geo_from AS geo_to, nullif(received, 0) AS imported FROM net)
    USING (year, product, geo_from, geo_to)
LEFT JOIN flow_panel_build USING (year, product, geo_from, geo_to)
WHERE old_value <> new_value
