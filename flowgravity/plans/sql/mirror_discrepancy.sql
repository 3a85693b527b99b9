-- uses: mirror_flows
SELECT product, geo_from, geo_to, count(*) AS n_years,
       sum(exporter_side) AS exporter_total, sum(importer_side) AS importer_total,
       median(importer_side / exporter_side) AS median_ratio,
       sum(abs(exporter_side - importer_side)) / (exporter_total + importer_total) AS disagreement
FROM mirror_flows
WHERE geo_from <> geo_to AND 'WLD' NOT IN (geo_from, geo_to) AND exporter_side > 0 AND importer_side > 0
GROUP BY product, geo_from, geo_to
