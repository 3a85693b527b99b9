-- uses: trade_links, covariate_store_build
SELECT l.year, product, geo_to, sum(value) AS total_import,
       sum(value * epu) / sum(value) FILTER (epu IS NOT NULL) AS epu_exposure,
       sum(value * gprc) / sum(value) FILTER (gprc IS NOT NULL) AS gprc_exposure,
       sum(value * spread) / sum(value) FILTER (spread IS NOT NULL) AS spread_exposure,
       coalesce(sum(value) FILTER (gprc IS NOT NULL), 0) / total_import AS gprc_coverage,
       coalesce(sum(value) FILTER (landlocked), 0) / total_import AS landlocked_share
FROM trade_links l LEFT JOIN covariate_store_build c ON c.year = l.year AND c.geo = l.geo_from
GROUP BY l.year, product, geo_to
