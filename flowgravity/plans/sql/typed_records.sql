-- Every archived record with its report key and its amount, null where unreadable.
SELECT CASE WHEN regexp_full_match(yr, '[0-9]{4}') THEN CAST(yr AS INTEGER) END AS year,
       CASE WHEN contains(file_name, 'total') THEN 'total' ELSE request_code END AS product,
       lower(rg_desc) AS direction, rt3iso AS geo_from, pt3iso AS geo_to, fetched_at,
       CASE WHEN regexp_full_match(trade_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(trade_value AS DOUBLE)) THEN TRY_CAST(trade_value AS DOUBLE) END AS amount,
       coalesce(amount, 0) AS value,
       year IS NOT NULL AND product IS NOT NULL AND direction IS NOT NULL
           AND geo_from IS NOT NULL AND geo_to IS NOT NULL AS complete
FROM trade_records
