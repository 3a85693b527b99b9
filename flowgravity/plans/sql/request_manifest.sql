-- uses: reporting_areas, code_list_entries, year_batches, studied_chapters
SELECT area_id, entry_id AS request_code, request_years, area_name, geo, entry_text AS request_text
FROM reporting_areas, code_list_entries, year_batches
WHERE list_name = 'commodities' AND (entry_id = '99' OR entry_id IN (SELECT chapter FROM studied_chapters))
