-- uses: flow_panel_build
SELECT a.year, a.product, a.geo_from, a.geo_to,
       a.value AS export_value, b.value AS import_value, a.value - b.value AS net_export
FROM flow_panel_build a
JOIN flow_panel_build b
  ON b.year = a.year AND b.product = a.product AND b.geo_from = a.geo_to AND b.geo_to = a.geo_from
