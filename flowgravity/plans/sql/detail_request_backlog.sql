-- uses: reporting_areas, year_batches, landed_requests
SELECT request_code, request_years, batch_no,
       string_agg(area_id, ',' ORDER BY area_id) AS area_ids, string_agg(geo, ',' ORDER BY area_id) AS geos
FROM (
    SELECT *, CAST((row_number() OVER (PARTITION BY request_code, request_years ORDER BY area_id) - 1) // 5
                   AS INTEGER) AS batch_no
    FROM (SELECT request_code, request_years, area_id, geo
          FROM (SELECT request_code FROM trade_records UNION SELECT request_code FROM api_responses),
               reporting_areas, year_batches
          WHERE request_code <> 'TOTAL' AND geo <> 'world')
    ANTI JOIN landed_requests USING (area_id, request_code, request_years)
)
GROUP BY ALL
