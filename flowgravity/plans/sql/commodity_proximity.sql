-- uses: export_specialisation_build
WITH specialists AS (
    SELECT *, count(*) OVER (PARTITION BY year, cmd_code) AS ubiquity FROM export_specialisation_build WHERE specialised
)
SELECT year, code_length, a.cmd_code, b.cmd_code AS neighbour, count(*) / max(greatest(a.ubiquity, b.ubiquity)) AS proximity
FROM specialists a JOIN specialists b USING (year, code_length, geo)
WHERE a.cmd_code <> b.cmd_code
GROUP BY ALL
