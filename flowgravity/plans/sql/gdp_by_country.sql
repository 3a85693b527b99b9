SELECT iso2c, TRY_CAST(yr AS INTEGER) AS year, iso3 AS geo, CASE WHEN NOT isnan(gdp_value) THEN gdp_value END AS gdp
FROM gdp_indicator LEFT JOIN country_codes ON iso2 = iso2c
WHERE regexp_full_match(yr, '20[01][0-9]')
