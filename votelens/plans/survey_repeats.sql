-- Survey keys that appear more than once, and whether their copies differ.
SELECT geography, geoid, variable, count(*) AS copies,
    count(DISTINCT (name, coalesce(CAST(estimate AS VARCHAR), '<null>'), coalesce(CAST(moe AS VARCHAR), '<null>'), year, state)) > 1 AS conflicting
FROM survey_cells
GROUP BY geography, geoid, variable
HAVING count(*) > 1
