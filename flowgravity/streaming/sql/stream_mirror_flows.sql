-- uses: mirror_flows
FROM mirror_flows WHERE value IS NOT NULL AND 'WLD' NOT IN (geo_from, geo_to)
