-- uses: dominant_direction, capital_distances, gdp_by_country, cds_spreads
SELECT year, product, count(*) AS n_pairs, count(*) FILTER (value < 0) AS n_negative,
       count(*) FILTER (NOT has_distance) AS n_no_distance, count(*) FILTER (NOT has_gdp) AS n_no_gdp,
       count(*) FILTER (NOT has_spread) AS n_no_spread, count(*) FILTER (usable) AS n_usable,
       coalesce(sum(value) FILTER (usable), 0) / sum(value) FILTER (value > 0) AS usable_value_share
FROM (
    SELECT p.year, product, value, coalesce(distance_km <> 0, false) AS has_distance,
           coalesce(a.gdp > 0 AND b.gdp > 0 AND isfinite(a.gdp) AND isfinite(b.gdp), false) AS has_gdp,
           coalesce(isfinite(spread), false) AS has_spread,
           value >= 0 AND has_distance AND has_gdp AND has_spread AS usable
    FROM dominant_direction p
    LEFT JOIN capital_distances USING (geo_from, geo_to)
    LEFT JOIN gdp_by_country a ON a.year = p.year AND a.geo = geo_from
    LEFT JOIN gdp_by_country b ON b.year = p.year AND b.geo = geo_to
    LEFT JOIN cds_spreads s ON s.year = p.year AND s.geo = geo_from
)
GROUP BY ALL
