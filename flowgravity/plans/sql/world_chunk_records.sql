SELECT chunk_id, CAST(record_no AS INTEGER) AS record_no, geos, request_code, item.yr, item.rg_desc,
       item.rt3iso, item.pt3iso, item.cmd_code, item.cmd_desc, item.trade_value
FROM (SELECT chunk_id, geos, request_code,
             unnest(payload.records) AS item, generate_subscripts(payload.records, 1) AS record_no
      FROM world_chunks WHERE contains(file_name, 'all_data'))
