-- uses: networks, country_universe, trade_links
WITH RECURSIVE reach AS (
    SELECT year, product, geo, geo AS target FROM networks, country_universe
    UNION
    SELECT r.year, r.product, r.geo, l.geo_to
    FROM reach r JOIN trade_links l ON l.year = r.year AND l.product = r.product AND l.geo_from = r.target
)
SELECT inward.year, inward.product, inward.target AS geo, min(outward.target) AS component,
       count(outward.target) AS n_members, n_members > 1 AND n_members = count(*) AS self_supplied
FROM reach inward
LEFT JOIN reach outward ON outward.year = inward.year AND outward.product = inward.product
                       AND outward.geo = inward.target AND outward.target = inward.geo
GROUP BY inward.year, inward.product, inward.target
