-- uses: typed_records, answer_reports
SELECT * EXCLUDE (n_sightings),
       lead(valid_from) OVER (PARTITION BY year, product, direction, geo_from, geo_to ORDER BY version_no) AS valid_to,
       n_sightings
FROM (
    SELECT year, product, direction, geo_from, geo_to, CAST(version_no AS INTEGER) AS version_no, value,
           min(fetched_at) AS valid_from, count(*) AS n_sightings
    FROM (
        SELECT *, count(*) FILTER (changed)
                  OVER (PARTITION BY year, product, direction, geo_from, geo_to ORDER BY fetched_at) AS version_no
        FROM (
            SELECT *, value IS DISTINCT FROM lag(value)
                      OVER (PARTITION BY year, product, direction, geo_from, geo_to ORDER BY fetched_at) AS changed
            FROM (SELECT year, product, direction, geo_from, geo_to, fetched_at, max(value) AS value
                  FROM (FROM typed_records UNION ALL BY NAME FROM answer_reports)
                  WHERE COLUMNS(['year', 'product', 'direction', 'geo_from', 'geo_to']) IS NOT NULL
                  GROUP BY ALL)
        )
    )
    GROUP BY ALL
)
