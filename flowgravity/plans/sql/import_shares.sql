-- uses: flow_panel_build
SELECT *, coalesce(value / nullif(sum(value) OVER (PARTITION BY year, product, geo_to), 0), 0) AS share
FROM flow_panel_build
WHERE value <> 0
