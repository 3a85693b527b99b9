-- uses: country_name_codes
SELECT yr AS year, geo, arg_max(spread, row_no) AS spread
FROM cds_sheet JOIN country_name_codes ON country_name = country
WHERE yr IS NOT NULL AND geo IS NOT NULL AND NOT isnan(spread)
GROUP BY ALL
