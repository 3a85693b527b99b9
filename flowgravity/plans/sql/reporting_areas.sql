-- uses: code_list_entries, country_name_codes
SELECT *, CAST(row_number() OVER (ORDER BY area_id) AS INTEGER) AS place
FROM (
    SELECT *
    FROM (SELECT entry_id AS area_id, entry_text AS area_name, if(entry_text = 'World', 'world', geo) AS geo
          FROM code_list_entries JOIN country_name_codes ON country_name = entry_text
          WHERE list_name = 'areas')
    WHERE geo IS NOT NULL AND NOT contains(area_name, 'Fmr ')
    QUALIFY count(*) OVER (PARTITION BY geo) = 1 OR NOT contains(area_name, ' ')
)
