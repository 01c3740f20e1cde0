-- County survey cells pivoted to an estimate and a margin column per cell.
SELECT geoid, name,
    max(CASE WHEN variable = 'B01001_001' THEN estimate END) AS B01001_001_E,
    max(CASE WHEN variable = 'B01001_001' THEN moe END) AS B01001_001_M,
    max(CASE WHEN variable = 'B19013_001' THEN estimate END) AS B19013_001_E,
    max(CASE WHEN variable = 'B19013_001' THEN moe END) AS B19013_001_M,
    max(CASE WHEN variable = 'B19083_001' THEN estimate END) AS B19083_001_E,
    max(CASE WHEN variable = 'B19083_001' THEN moe END) AS B19083_001_M
FROM survey_cells
WHERE geography = 'county' AND year = 2018 AND variable IN ('B01001_001', 'B19013_001', 'B19083_001')
GROUP BY geoid, name
