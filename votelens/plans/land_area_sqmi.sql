-- Land area per area in square miles.
SELECT geography, geoid, aland / 2589988.110336 AS aland_sqmi FROM land_areas
