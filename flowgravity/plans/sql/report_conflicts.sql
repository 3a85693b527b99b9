-- uses: typed_records
SELECT year, product, direction, geo_from, geo_to, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value, sum(DISTINCT value) AS sum_value,
       first(value ORDER BY fetched_at DESC, value DESC) AS kept_value
FROM typed_records
WHERE complete
GROUP BY year, product, direction, geo_from, geo_to
HAVING count(DISTINCT value) > 1
