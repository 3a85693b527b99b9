-- uses: flow_panel_build
SELECT year, product, least(geo_from, geo_to) AS geo_low, greatest(geo_from, geo_to) AS geo_high,
       geo_from, geo_to, value
FROM flow_panel_build
WHERE geo_from <> geo_to
QUALIFY row_number() OVER (PARTITION BY year, product, geo_low, geo_high ORDER BY value DESC, geo_from) = 1
