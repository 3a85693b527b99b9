-- uses: flow_panel_build
-- The positive flows between different countries.
FROM flow_panel_build WHERE value > 0 AND geo_from <> geo_to
