-- uses: networks, country_universe, net_reports
SELECT product, geo, min(year) AS first_year, max(year) AS last_year, CAST(count(*) AS INTEGER) AS n_years,
       coalesce(sum(lost), 0) AS partner_reported
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY product, geo ORDER BY year) AS spell
    FROM (SELECT year, product, geo FROM networks, country_universe
          EXCEPT SELECT year, product, geo_from FROM net_reports)
)
LEFT JOIN (SELECT year, product, geo_to AS geo, sum(net_import) AS lost
           FROM net_reports WHERE geo_from <> 'WLD' GROUP BY ALL) USING (year, product, geo)
GROUP BY product, geo, spell
