-- Distances from the chord between unit vectors, a formula independent of the library's.
WITH points AS (
    SELECT country, iso3,
           CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN
               [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
                sin(radians(latitude))] END AS unit
    FROM centroids LEFT JOIN country_codes ON iso2 = country
)
SELECT a.country AS iso2_from, b.country AS iso2_to, a.iso3 AS geo_from, b.iso3 AS geo_to,
       2 * 6371.01 * atan2(list_distance(a.unit, b.unit), list_distance(a.unit, [-x FOR x IN b.unit])) AS distance_km
FROM points a JOIN points b ON a.country <> b.country
