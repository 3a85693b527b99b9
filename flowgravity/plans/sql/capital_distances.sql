-- uses: country_name_codes
WITH points AS (
    SELECT geo, [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)), sin(radians(lat))] AS unit
    FROM (FROM cities WHERE capital = 1 QUALIFY row_number() OVER (PARTITION BY country_etc ORDER BY row_no) = 1)
    JOIN country_name_codes ON country_name = country_etc
    WHERE geo IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY geo ORDER BY row_no) = 1
)
SELECT a.geo AS geo_from, b.geo AS geo_to,
       2 * 6371.01 * atan2(list_distance(a.unit, b.unit), list_distance(a.unit, [-x FOR x IN b.unit])) AS distance_km
FROM points a JOIN points b ON a.geo <> b.geo
