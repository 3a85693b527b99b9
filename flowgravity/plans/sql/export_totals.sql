-- uses: world_chunk_records
SELECT cmd_desc, count(*) AS n_records, count(*) - count(amount) AS n_missing, sum(amount) / 1e9 AS known_billions,
       CASE WHEN n_missing = 0 THEN known_billions END AS export_billions
FROM (SELECT cmd_desc,
             CASE WHEN regexp_full_match(trade_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                   AND isfinite(TRY_CAST(trade_value AS DOUBLE)) THEN TRY_CAST(trade_value AS DOUBLE) END AS amount
      FROM world_chunk_records WHERE rg_desc = 'Export')
GROUP BY cmd_desc
