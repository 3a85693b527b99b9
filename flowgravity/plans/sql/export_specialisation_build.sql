-- uses: world_chunk_records
SELECT *, round(rca, 9) >= 1 AS specialised
FROM (
    SELECT *, (value / sum(value) OVER (PARTITION BY year, code_length, geo))
              / (sum(value) OVER (PARTITION BY year, cmd_code) / sum(value) OVER (PARTITION BY year, code_length)) AS rca
    FROM (
        SELECT TRY_CAST(yr AS INTEGER) AS year, rt3iso AS geo, cmd_code, CAST(length(cmd_code) AS INTEGER) AS code_length,
               TRY_CAST(trade_value AS DOUBLE) AS value
        FROM world_chunk_records
        WHERE rg_desc = 'Export' AND pt3iso = 'WLD' AND regexp_full_match(yr, '[0-9]{4}')
          AND rt3iso IS NOT NULL AND cmd_code IS NOT NULL AND isfinite(value) AND value > 0
          AND regexp_full_match(trade_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        QUALIFY row_number() OVER (PARTITION BY yr, rt3iso, cmd_code ORDER BY chunk_id DESC, value DESC) = 1
    )
)
