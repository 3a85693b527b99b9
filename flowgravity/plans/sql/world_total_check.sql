-- uses: clean_reports
SELECT year, product, direction, geo_from,
       max(value) FILTER (geo_to = 'WLD') AS world_value,
       count(*) FILTER (geo_to <> 'WLD') AS n_partners,
       coalesce(sum(value) FILTER (geo_to <> 'WLD'), 0) AS partner_sum,
       world_value - partner_sum AS unallocated,
       partner_sum / nullif(world_value, 0) AS coverage
FROM clean_reports
GROUP BY year, product, direction, geo_from
