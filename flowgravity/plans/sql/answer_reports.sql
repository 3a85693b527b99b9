-- uses: distinct_responses, json_response_records, csv_response_records
-- The records of newly landed answers, typed like the archive's.
SELECT response_id, geo, r.request_code, fetched_at,
       CASE WHEN regexp_full_match(yr, '[0-9]{4}') THEN CAST(yr AS INTEGER) END AS year,
       if(r.request_code = 'TOTAL', 'total', r.request_code) AS product,
       lower(rg_desc) AS direction, rt3iso AS geo_from, pt3iso AS geo_to,
       CASE WHEN regexp_full_match(trade_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(trade_value AS DOUBLE)) THEN TRY_CAST(trade_value AS DOUBLE) ELSE 0 END AS value
FROM (FROM json_response_records UNION ALL FROM csv_response_records) r
JOIN distinct_responses USING (response_id)
