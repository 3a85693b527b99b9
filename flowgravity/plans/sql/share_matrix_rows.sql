-- uses: flow_panel_build, import_shares
SELECT year, product, geo_from, CAST(count(*) FILTER (geo_to < geo_from) AS INTEGER) AS node_no,
       list(coalesce(share, 0) ORDER BY geo_to) AS shares
FROM flow_panel_build LEFT JOIN import_shares USING (year, product, geo_from, geo_to)
GROUP BY year, product, geo_from
