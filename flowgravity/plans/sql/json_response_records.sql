-- uses: distinct_responses
SELECT response_id, CAST(record_no AS INTEGER) AS record_no, request_code,
       item ->> 'yr' AS yr, item ->> 'rgDesc' AS rg_desc, item ->> 'rt3ISO' AS rt3iso, item ->> 'pt3ISO' AS pt3iso,
       item ->> 'cmdDescE' AS cmd_desc, item ->> 'TradeValue' AS trade_value
FROM (SELECT response_id, request_code, unnest(items) AS item, generate_subscripts(items, 1) AS record_no
      FROM (SELECT *, json_extract(document, '$.dataset[*]') AS items FROM distinct_responses))
