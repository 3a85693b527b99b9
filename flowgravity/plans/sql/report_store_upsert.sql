-- uses: typed_records, answer_reports, clean_reports
SELECT merged.*, archived.value AS old_value,
       CASE WHEN archived.value IS NULL THEN 'inserted' WHEN archived.value <> merged.value THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    SELECT year, product, direction, geo_from, geo_to, first(value ORDER BY fetched_at DESC, value DESC) AS value
    FROM (FROM typed_records UNION ALL BY NAME FROM answer_reports)
    WHERE COLUMNS(['year', 'product', 'direction', 'geo_from', 'geo_to']) IS NOT NULL
    GROUP BY ALL
) merged
LEFT JOIN clean_reports archived USING (year, product, direction, geo_from, geo_to)
