-- uses: typed_records
SELECT year, product, direction, geo_from, geo_to, value
FROM typed_records
WHERE complete
QUALIFY row_number() OVER (
    PARTITION BY year, product, direction, geo_from, geo_to ORDER BY fetched_at DESC, value DESC) = 1
