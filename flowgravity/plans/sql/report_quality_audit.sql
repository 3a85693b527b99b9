-- uses: typed_records
SELECT product, count(*) AS n_rows,
       count(*) FILTER (geo_to IS NULL) AS n_no_partner,
       count(*) FILTER (geo_to IS NOT NULL AND NOT complete) AS n_incomplete,
       count(*) FILTER (complete)
           - count(DISTINCT (year, direction, geo_from, geo_to)) FILTER (complete) AS n_superseded,
       count(DISTINCT (year, direction, geo_from, geo_to)) FILTER (complete) AS n_kept,
       count(*) FILTER (amount IS NULL) AS n_bad_value,
       n_no_partner / n_rows AS no_partner_share,
       coalesce(sum(value) FILTER (geo_to IS NULL), 0) AS no_partner_value
FROM typed_records
GROUP BY product
