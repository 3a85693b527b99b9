-- uses: gdp_by_country, cds_spreads, annual_uncertainty, risk_index_long, membership_long
-- uses: agreement_flags, capital_distances, centroid_distances
SELECT year, geo, gdp, spread, epu, gprc, landlocked, coalesce(partners, 0) AS n_agreement_partners,
       nearest_capital_km, nearest_centroid_km
FROM (SELECT CAST(unnest(range(2000, 2020)) AS INTEGER) AS year, iso3 AS geo FROM country_codes)
LEFT JOIN gdp_by_country USING (year, geo)
LEFT JOIN cds_spreads USING (year, geo)
LEFT JOIN (SELECT year, geo, avg(epu) AS epu FROM annual_uncertainty GROUP BY ALL) USING (year, geo)
LEFT JOIN (SELECT year, geo, avg(gprc) AS gprc FROM risk_index_long GROUP BY ALL) USING (year, geo)
LEFT JOIN (SELECT year, geo, member AS landlocked FROM membership_long WHERE attribute = 'landlocked') USING (year, geo)
LEFT JOIN (SELECT year, geo_from AS geo, count(*) AS partners FROM agreement_flags GROUP BY ALL) USING (year, geo)
LEFT JOIN (SELECT geo_from AS geo, min(distance_km) AS nearest_capital_km FROM capital_distances GROUP BY ALL) USING (geo)
LEFT JOIN (SELECT geo_from AS geo, min(distance_km) AS nearest_centroid_km FROM centroid_distances GROUP BY ALL) USING (geo)
