-- uses: net_reports
SELECT e.year, e.product, e.geo_from, e.geo_to,
       nullif(e.net_export, 0) AS exporter_side, nullif(i.net_import, 0) AS importer_side,
       coalesce((exporter_side + importer_side) / 2, exporter_side, importer_side) AS value
FROM net_reports e
LEFT JOIN net_reports i
  ON i.year = e.year AND i.product = e.product AND i.geo_from = e.geo_to AND i.geo_to = e.geo_from
