-- uses: flow_panel_build, net_reports
WITH seen AS (SELECT DISTINCT product, geo_from, year FROM net_reports WHERE year BETWEEN 2000 AND 2019),
runs AS (
    SELECT product, geo_from, min(year) AS first_year, max(year) AS last_year
    FROM (SELECT *, year - row_number() OVER (PARTITION BY product, geo_from, geo_to ORDER BY year) AS run
          FROM flow_panel_build WHERE value > 0 AND geo_from <> geo_to)
    GROUP BY product, geo_from, geo_to, run
)
SELECT product, last_year - first_year + 1 AS length, followed IS NULL AS censored
FROM runs
JOIN (SELECT product, geo_from, year + 1 AS first_year FROM seen) USING (product, geo_from, first_year)
LEFT JOIN (SELECT product, geo_from, year - 1 AS last_year, true AS followed FROM seen) USING (product, geo_from, last_year)
