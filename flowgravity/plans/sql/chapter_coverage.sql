-- uses: trade_links
SELECT year, geo_from AS geo, sum(least(parts, total)) AS chapter_exports, sum(total) AS total_exports,
       chapter_exports / total_exports AS coverage, count(*) FILTER (parts > total) AS n_exceeding,
       sum(greatest(parts - total, 0)) AS excess_exports
FROM (
    SELECT year, geo_from, coalesce(sum(value) FILTER (product <> 'total'), 0) AS parts,
           sum(value) FILTER (product = 'total') AS total
    FROM (SELECT * FROM trade_links
          QUALIFY length(product) = min(length(product)) OVER (PARTITION BY year, geo_from, geo_to, product[:2]))
    GROUP BY year, geo_from, geo_to
)
WHERE total > 0
GROUP BY year, geo_from
