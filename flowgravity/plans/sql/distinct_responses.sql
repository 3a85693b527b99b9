-- Each response once, with its body where that is readable as JSON or as CSV lines.
SELECT * EXCLUDE (body),
       CASE WHEN fmt = 'json' AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document,
       CASE WHEN fmt = 'csv' AND regexp_split_to_array(body, '\r?\n')[1]
                 = 'yr,rgDesc,rt3ISO,pt3ISO,ptTitle,cmdCode,cmdDescE,TradeValue'
            THEN regexp_split_to_array(body, '\r?\n')[2:] END AS csv_lines
FROM (SELECT DISTINCT * FROM api_responses)
