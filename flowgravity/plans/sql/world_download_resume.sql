-- uses: reporting_areas
SELECT *, format('https://stats.example/api/get?max=50000&type=C&freq=A&px=HS&ps=2019&r={}&p=0&rg=all&cc=AG2&fmt=json',
                 area_ids) AS url
FROM (
    SELECT batch_no, string_agg(geo, ',' ORDER BY area_id) AS geos, string_agg(area_id, ',' ORDER BY area_id) AS area_ids
    FROM (SELECT *, CAST((row_number() OVER (ORDER BY area_id) - 1) // 5 AS INTEGER) AS batch_no
          FROM reporting_areas WHERE geo <> 'world')
    GROUP BY batch_no
)
ANTI JOIN (FROM world_chunks WHERE contains(file_name, 'all_data') AND request_code = 'AG2') USING (geos, area_ids)
