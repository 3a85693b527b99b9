-- uses: networks, country_universe, import_shares
SELECT year, product, geo_omit, CAST(coalesce(sum(links_left), 0) AS BIGINT) AS n_links,
       coalesce(sum(weight_left), 0) AS share_left, count(*) FILTER (links_left = 0) AS n_cut_off
FROM (SELECT year, product, geo AS geo_omit FROM networks, country_universe)
LEFT JOIN (
    SELECT year, product, geo AS geo_omit, geo_to,
           count(*) FILTER (geo_from <> geo) AS links_left, sum(share) FILTER (geo_from <> geo) AS weight_left
    FROM import_shares JOIN country_universe ON geo <> geo_to
    WHERE share <> 0
    GROUP BY ALL
) USING (year, product, geo_omit)
GROUP BY ALL
