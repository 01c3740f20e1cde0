-- Rows with missing identifying fields, with missing vote fields, and all rows.
WITH typed AS (
    SELECT
        CASE WHEN trim(state) IN ('.', 'NA', '?', '') THEN NULL ELSE trim(state) END AS state,
        CASE WHEN trim(county) IN ('.', 'NA', '?', '') THEN NULL ELSE trim(county) END AS county,
        CASE WHEN trim(fipscode) IN ('.', 'NA', '?', '') THEN NULL ELSE trim(fipscode) END AS fipscode,
        CASE WHEN trim(fipscode2) IN ('.', 'NA', '?', '') THEN NULL ELSE trim(fipscode2) END AS fipscode2,
        CASE WHEN trim(office) IN ('.', 'NA', '?', '') THEN NULL ELSE trim(office) END AS office,
        CASE WHEN trim(district) IN ('.', 'NA', '?', '') THEN NULL ELSE trim(district) END AS district,
        CAST(CASE WHEN trim(total_votes) IN ('.', 'NA', '?', '') THEN NULL ELSE trim(total_votes) END AS BIGINT) AS total_votes,
        CAST(CASE WHEN trim(dem) IN ('.', 'NA', '?', '') THEN NULL ELSE trim(dem) END AS BIGINT) AS dem,
        CAST(CASE WHEN trim(rep) IN ('.', 'NA', '?', '') THEN NULL ELSE trim(rep) END AS BIGINT) AS rep,
        CAST(CASE WHEN trim(other) IN ('.', 'NA', '?', '') THEN NULL ELSE trim(other) END AS BIGINT) AS other,
        reported_at
    FROM vote_returns
)
SELECT 'ids' AS "check", count(*) FILTER (WHERE state IS NULL OR county IS NULL OR fipscode IS NULL OR fipscode2 IS NULL OR office IS NULL OR district IS NULL) AS "rows" FROM typed
UNION ALL SELECT 'votes', count(*) FILTER (WHERE total_votes IS NULL OR dem IS NULL OR rep IS NULL) FROM typed
UNION ALL SELECT 'rows', count(*) FROM typed
