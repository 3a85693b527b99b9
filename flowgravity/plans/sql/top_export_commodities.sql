-- uses: export_totals
SELECT CAST(row_number() OVER (ORDER BY export_billions DESC NULLS LAST, cmd_desc NULLS LAST) AS INTEGER) AS place,
       cmd_desc, export_billions
FROM export_totals
QUALIFY place <= 20
