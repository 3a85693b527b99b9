-- uses: net_reports
SELECT year, product, geo_from, geo_to, coalesce((sent + received) / 2, sent, received) AS value,
       CASE WHEN sent IS NULL THEN 'importer' WHEN received IS NULL THEN 'exporter' ELSE 'both' END AS basis,
       filed IS NULL AS recovered
FROM (SELECT year, product, geo_from, geo_to, nullif(net_export, 0) AS sent, true AS filed FROM net_reports)
FULL JOIN (SELECT year, product, geo_to AS geo_from, geo_from AS geo_to, nullif(net_import, 0) AS received
           FROM net_reports) USING (year, product, geo_from, geo_to)
WHERE coalesce(sent, received) IS NOT NULL AND geo_from <> 'WLD' AND geo_to <> 'WLD'
