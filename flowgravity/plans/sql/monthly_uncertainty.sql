-- uses: uncertainty_cells, country_name_codes
SELECT row_no, sheet_column, geo, make_date(yr, mon, 1) AS month_start, cell / 100 AS epu
FROM uncertainty_cells JOIN country_name_codes ON country_name = sheet_column
WHERE geo IS NOT NULL AND NOT isnan(cell) AND yr BETWEEN 1 AND 9999 AND mon BETWEEN 1 AND 12
