-- uses: flow_panel_build, membership_long
SELECT p.year, product, a.attribute AS agreement, count(DISTINCT geo_from) AS n_members,
       coalesce(sum(value) FILTER (value > 0 AND geo_from <> geo_to), 0) AS member_exports,
       coalesce(sum(value) FILTER (value > 0 AND geo_from <> geo_to AND b.member), 0) AS intra_exports,
       intra_exports / nullif(member_exports, 0) AS intra_share
FROM flow_panel_build p
JOIN membership_long a ON a.year = p.year AND a.geo = geo_from AND a.member
LEFT JOIN membership_long b ON b.year = p.year AND b.geo = geo_to AND b.attribute = a.attribute
WHERE a.attribute IN ('gcc', 'mercosur', 'eu', 'eurozone', 'efta', 'comesa', 'afta', 'nafta')
GROUP BY p.year, product, a.attribute
