-- uses: net_reports
SELECT year, product, geo_from, geo_to,
       unnest(['import', 'export', 're_import', 're_export', 'net_export', 'net_import', 'net_trade']) AS measure,
       unnest([import_value, export_value, re_import, re_export, net_export, net_import, net_trade]) AS value
FROM net_reports
