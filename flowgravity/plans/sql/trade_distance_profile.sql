-- uses: trade_links, capital_distances, centroid_distances
SELECT year, product, count(*) AS n_links,
       sum(value * by_capital) / sum(value) FILTER (by_capital IS NOT NULL) AS capital_km,
       sum(value * by_centroid) / sum(value) FILTER (by_centroid IS NOT NULL) AS centroid_km,
       min(by_capital) FILTER (2 * nearer >= located) AS median_capital_km
FROM (
    SELECT year, product, value, a.distance_km AS by_capital, b.distance_km AS by_centroid,
           sum(value) OVER (PARTITION BY year, product ORDER BY a.distance_km NULLS LAST) AS nearer,
           sum(value) FILTER (a.distance_km IS NOT NULL) OVER (PARTITION BY year, product) AS located
    FROM trade_links
    LEFT JOIN capital_distances a USING (geo_from, geo_to)
    LEFT JOIN centroid_distances b USING (geo_from, geo_to)
)
GROUP BY ALL
