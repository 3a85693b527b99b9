SELECT month_start, upper(sheet_column[6:]) AS geo, CAST(year(month_start) AS INTEGER) AS year,
       CASE WHEN NOT isnan(cell) THEN cell END AS gprc
FROM gpr_sheet UNPIVOT INCLUDE NULLS (cell FOR sheet_column IN (COLUMNS('^gprc_')))
