-- uses: net_reports
-- Every year and product of the panel.
SELECT CAST(unnest(range(2000, 2020)) AS INTEGER) AS year, product
FROM (SELECT DISTINCT product FROM net_reports)
