-- uses: monthly_uncertainty, uncertainty_cells
SELECT row_no, sheet_column, geo, yr AS year,
       (epu + lead(epu) OVER (PARTITION BY geo ORDER BY yr, row_no, column_no)) / 2 AS epu
FROM monthly_uncertainty JOIN uncertainty_cells USING (row_no, sheet_column)
WHERE mon = 1
