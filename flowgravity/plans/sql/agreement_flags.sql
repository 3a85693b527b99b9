-- uses: membership_long
SELECT year, a.geo AS geo_from, b.geo AS geo_to,
       bool_or(attribute = 'gcc') AS gcc, bool_or(attribute = 'mercosur') AS mercosur,
       bool_or(attribute = 'eu') AS eu, bool_or(attribute = 'eurozone') AS eurozone,
       bool_or(attribute = 'efta') AS efta, bool_or(attribute = 'comesa') AS comesa,
       bool_or(attribute = 'afta') AS afta, bool_or(attribute = 'nafta') AS nafta
FROM membership_long a JOIN membership_long b USING (year, attribute)
WHERE a.member AND b.member AND a.geo <> b.geo
  AND attribute IN ('gcc', 'mercosur', 'eu', 'eurozone', 'efta', 'comesa', 'afta', 'nafta')
GROUP BY ALL
