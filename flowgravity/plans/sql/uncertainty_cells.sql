-- The policy uncertainty sheet with one row per cell. A blank row gives even an empty sheet its columns.
SELECT row_no, yr, mon, sheet_column, column_no, CAST(cells ->> ('/' || sheet_column) AS DOUBLE) AS cell
FROM (SELECT *, unnest(json_keys(cells)) AS sheet_column, generate_subscripts(json_keys(cells), 1) AS column_no
      FROM (SELECT row_no, yr, mon, to_json(sheet) AS cells
            FROM (FROM epu_sheet UNION ALL BY NAME SELECT NULL AS row_no) sheet))
WHERE sheet_column NOT IN ('row_no', 'yr', 'mon')
