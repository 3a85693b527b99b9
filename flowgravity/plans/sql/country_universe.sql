-- uses: net_reports
SELECT geo, bool_or(reports) AS is_reporter, bool_or(NOT reports) AS is_partner
FROM (SELECT geo_from AS geo, true AS reports FROM net_reports UNION SELECT geo_to, false FROM net_reports)
WHERE geo <> 'WLD'
GROUP BY geo
