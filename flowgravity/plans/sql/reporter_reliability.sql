-- uses: net_reports
SELECT year, geo, role, count(*) AS n_reports, count(*) FILTER (other > 0) AS n_mirrored,
       coalesce(sum(own) FILTER (other > 0), 0) / sum(own) AS mirrored_share,
       sum(own - other) FILTER (other > 0) / sum(own + other) FILTER (other > 0) AS bias,
       sum(abs(own - other)) FILTER (other > 0) / sum(own + other) FILTER (other > 0) AS disagreement
FROM (
    SELECT a.year, a.geo_from AS geo, unnest(['exporter', 'importer']) AS role,
           unnest([a.net_export, a.net_import]) AS own, unnest([b.net_import, b.net_export]) AS other
    FROM net_reports a
    LEFT JOIN net_reports b
      ON b.year = a.year AND b.product = a.product AND b.geo_from = a.geo_to AND b.geo_to = a.geo_from
    WHERE a.geo_from <> a.geo_to AND 'WLD' NOT IN (a.geo_from, a.geo_to)
)
WHERE own > 0
GROUP BY ALL
