-- The studied years, five to a request.
SELECT string_agg(year, ',' ORDER BY year) AS request_years
FROM range(2000, 2020) years(year)
GROUP BY year // 5
