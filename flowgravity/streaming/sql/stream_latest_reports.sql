-- uses: typed_records
SELECT year, product, direction, geo_from, geo_to, value, fetched_at, count(*) OVER report AS n_seen
FROM typed_records
WHERE complete
WINDOW report AS (PARTITION BY year, product, direction, geo_from, geo_to)
QUALIFY row_number() OVER (report ORDER BY fetched_at DESC, value DESC) = 1
