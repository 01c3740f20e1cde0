-- Cleaned returns: correction applied, missing party votes 0, rows with votes.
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
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY state, fipscode, district, office
        ORDER BY reported_at DESC NULLS LAST, total_votes DESC NULLS LAST, dem DESC NULLS LAST,
                 rep DESC NULLS LAST, other DESC NULLS LAST, county DESC NULLS LAST,
                 fipscode2 DESC NULLS LAST) AS rn
    FROM typed
),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
clean AS (
    SELECT state, county, fipscode, fipscode2, office, district, total_votes,
        coalesce(CASE WHEN state = 'QE' AND district = '4' THEN other ELSE dem END, 0) AS dem,
        coalesce(rep, 0) AS rep,
        coalesce(CASE WHEN state = 'QE' AND district = '4' THEN NULL ELSE other END, 0) AS other,
        reported_at
    FROM latest
    WHERE total_votes > 0
)
SELECT state, county, fipscode, fipscode2, office, district, total_votes, dem, rep, other, reported_at FROM clean
