-- uses: flow_panel_build, agreement_flags, gdp_by_country, capital_distances, cds_spreads
-- Both directions of every pair with all covariates but the eigenvalue score.
SELECT p.year, product, geo_from, geo_to, value,
       coalesce(gcc, false) AS gcc, coalesce(mercosur, false) AS mercosur,
       coalesce(eu, false) AS eu, coalesce(eurozone, false) AS eurozone,
       coalesce(efta, false) AS efta, coalesce(comesa, false) AS comesa,
       coalesce(afta, false) AS afta, coalesce(nafta, false) AS nafta,
       a.gdp AS gdp_from, b.gdp AS gdp_to, distance_km, s.spread AS spread_from, t.spread AS spread_to
FROM flow_panel_build p
LEFT JOIN agreement_flags USING (year, geo_from, geo_to)
LEFT JOIN capital_distances USING (geo_from, geo_to)
LEFT JOIN gdp_by_country a ON a.year = p.year AND a.geo = geo_from
LEFT JOIN gdp_by_country b ON b.year = p.year AND b.geo = geo_to
LEFT JOIN cds_spreads s ON s.year = p.year AND s.geo = geo_from
LEFT JOIN cds_spreads t ON t.year = p.year AND t.geo = geo_to
WHERE geo_from <> geo_to
