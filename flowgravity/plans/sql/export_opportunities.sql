-- uses: export_specialisation_build, commodity_proximity
SELECT year, code_length, geo,
       CAST(row_number() OVER (PARTITION BY year, code_length, geo ORDER BY round(near / total, 9) DESC, cmd_code)
            AS INTEGER) AS place,
       cmd_code, near / total AS density, coalesce(rca, 0) AS rca
FROM (SELECT year, code_length, geo, cmd_code, sum(proximity) AS near
      FROM commodity_proximity
      JOIN (SELECT year, geo, cmd_code AS neighbour FROM export_specialisation_build WHERE specialised)
      USING (year, neighbour)
      GROUP BY ALL)
JOIN (SELECT year, cmd_code, sum(proximity) AS total FROM commodity_proximity GROUP BY ALL) USING (year, cmd_code)
LEFT JOIN export_specialisation_build USING (year, code_length, geo, cmd_code)
WHERE specialised IS NOT TRUE
QUALIFY place <= 20
