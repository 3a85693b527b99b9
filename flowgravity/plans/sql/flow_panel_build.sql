-- uses: networks, country_universe, mirror_flows
SELECT year, product, geo_from, geo_to, coalesce(value, 0) AS value
FROM (SELECT year, product, a.geo AS geo_from, b.geo AS geo_to FROM networks, country_universe a, country_universe b)
LEFT JOIN mirror_flows USING (year, product, geo_from, geo_to)
