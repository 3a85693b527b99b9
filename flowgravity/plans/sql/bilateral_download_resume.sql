-- uses: request_manifest, landed_requests
SELECT area_id, request_code, request_years, geo,
       format('https://stats.example/api/get?max=50000&type=C&freq=A&px=HS&ps={}&r={}&p=all&rg=all&cc={}&fmt=json',
              request_years, area_id, request_code) AS url
FROM request_manifest ANTI JOIN landed_requests USING (area_id, request_code, request_years)
