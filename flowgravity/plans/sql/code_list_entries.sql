SELECT list_name, entry ->> 'id' AS entry_id, min(entry ->> 'text') AS entry_text,
       list_name = 'commodities' AND (length(entry_id) = 2 OR entry_id IN ('ALL', 'TOTAL')) AS top_level
FROM (SELECT list_name, unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.results[*]')) AS entry
      FROM code_lists)
WHERE entry_id IS NOT NULL
GROUP BY list_name, entry_id
