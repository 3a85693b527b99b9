-- uses: trade_links
SELECT year, product, geo_to, count(*) AS n_suppliers, sum(value) AS total_import, sum(share * share) AS hhi,
       first(geo_from ORDER BY value DESC, geo_from) AS top_supplier, max(share) AS top_share
FROM (SELECT *, value / sum(value) OVER (PARTITION BY year, product, geo_to) AS share FROM trade_links)
GROUP BY ALL
