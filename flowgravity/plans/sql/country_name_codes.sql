-- uses: code_list_entries, uncertainty_cells
SELECT country_name, CASE WHEN count(iso3) = 1 THEN min(iso3) END AS geo, count(iso3) AS n_matches
FROM (SELECT entry_text AS country_name FROM code_list_entries WHERE list_name = 'areas'
      UNION SELECT country_etc FROM cities
      UNION SELECT country FROM cds_sheet
      UNION SELECT sheet_column FROM uncertainty_cells)
LEFT JOIN country_codes ON try(regexp_matches(country_name, name_pattern, 'is'))
WHERE country_name IS NOT NULL
GROUP BY country_name
