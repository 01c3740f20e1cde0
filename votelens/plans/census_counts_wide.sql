-- Decennial total and rural population per area.
SELECT geography, geoid, name,
    max(CASE WHEN variable = 'P002001' THEN value END) AS P002001,
    max(CASE WHEN variable = 'P002005' THEN value END) AS P002005
FROM census_counts
WHERE year = 2010 AND variable IN ('P002001', 'P002005')
GROUP BY geography, geoid, name
