-- uses: trade_balance_build, gdp_by_country
SELECT year, product, geo, exports, imports, exports - imports AS balance,
       exports / nullif(sum(exports) OVER (PARTITION BY year, product), 0) AS world_share,
       CASE WHEN lag(exports) OVER years > 0 THEN exports / lag(exports) OVER years END AS export_growth,
       CASE WHEN gdp > 0 THEN (exports + imports) / gdp END AS openness
FROM (SELECT year, product, geo_from AS geo,
             coalesce(sum(export_value) FILTER (geo_from <> geo_to), 0) AS exports,
             coalesce(sum(import_value) FILTER (geo_from <> geo_to), 0) AS imports
      FROM trade_balance_build GROUP BY ALL)
LEFT JOIN gdp_by_country USING (year, geo)
WINDOW years AS (PARTITION BY product, geo ORDER BY year)
