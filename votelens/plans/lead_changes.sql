-- Changes of the lead in every district: the whole count is made anew for each time at which reports came in.
WITH trimmed AS (
    SELECT
        trim(state) AS state,
        trim(fipscode) AS fipscode,
        trim(county) AS county,
        trim(fipscode2) AS fipscode2,
        trim(office) AS office,
        trim(district) AS district,
        trim(total_votes) AS total_votes,
        trim(dem) AS dem,
        trim(rep) AS rep,
        trim(other) AS other,
        reported_at
    FROM vote_returns
),
typed AS (
    SELECT
        CASE WHEN state IN ('.', 'NA', '?', '') THEN NULL ELSE state END AS state,
        CASE WHEN county IN ('.', 'NA', '?', '') THEN NULL ELSE county END AS county,
        CASE WHEN fipscode IN ('.', 'NA', '?', '') THEN NULL ELSE fipscode END AS fipscode,
        CASE WHEN fipscode2 IN ('.', 'NA', '?', '') THEN NULL ELSE fipscode2 END AS fipscode2,
        CASE WHEN office IN ('.', 'NA', '?', '') THEN NULL ELSE office END AS office,
        CASE WHEN district IN ('.', 'NA', '?', '') THEN NULL ELSE district END AS district,
        CAST(CASE WHEN total_votes IN ('.', 'NA', '?', '') THEN NULL ELSE total_votes END AS BIGINT) AS total_votes,
        CAST(CASE WHEN dem IN ('.', 'NA', '?', '') THEN NULL ELSE dem END AS BIGINT) AS dem,
        CAST(CASE WHEN rep IN ('.', 'NA', '?', '') THEN NULL ELSE rep END AS BIGINT) AS rep,
        CAST(CASE WHEN other IN ('.', 'NA', '?', '') THEN NULL ELSE other END AS BIGINT) AS other,
        reported_at
    FROM trimmed
),
numbered AS (
    SELECT *,
        CASE WHEN state IN ('ZA', 'ZB', 'ZC', 'ZD', 'ZE') THEN 0
             ELSE CAST(trunc(TRY_CAST(district AS DOUBLE)) AS INTEGER) END AS district_no
    FROM typed
),
moments AS (SELECT DISTINCT state, district_no, reported_at AS moment FROM numbered WHERE district_no IS NOT NULL),
ranked AS (
    SELECT n.*, m.moment, row_number() OVER (
        PARTITION BY n.state, n.district_no, m.moment, n.fipscode, n.district, n.office
        ORDER BY n.reported_at DESC, n.total_votes DESC NULLS LAST, n.dem DESC NULLS LAST,
                 n.rep DESC NULLS LAST, n.other DESC NULLS LAST) AS rn
    FROM moments m JOIN numbered n
        ON n.state IS NOT DISTINCT FROM m.state AND n.district_no = m.district_no AND n.reported_at <= m.moment
),
clean AS (
    SELECT state, district_no, moment, total_votes,
        coalesce(CASE WHEN state = 'QE' AND district = '4' THEN other ELSE dem END, 0) AS dem,
        coalesce(rep, 0) AS rep,
        CASE WHEN state = 'QE' AND district = '4' THEN 0 ELSE coalesce(other, 0) END AS other
    FROM ranked
    WHERE rn = 1 AND total_votes > 0
),
shares AS (
    SELECT state, district_no, moment, CAST(sum(total_votes) AS BIGINT) AS votes,
        CAST(sum(dem) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS dem_prop,
        CAST(sum(rep) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS rep_prop,
        CAST(sum(other) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS other_prop
    FROM clean
    GROUP BY state, district_no, moment
),
standings AS (
    SELECT m.state, m.district_no AS district, m.moment AS reported_at, votes, dem_prop, rep_prop, other_prop,
        CASE WHEN votes IS NULL THEN NULL
             WHEN dem_prop >= rep_prop AND dem_prop >= other_prop THEN 'Democrat'
             WHEN rep_prop >= other_prop THEN 'Republican'
             ELSE 'Other' END AS leader
    FROM moments m LEFT JOIN shares s
        ON s.state IS NOT DISTINCT FROM m.state AND s.district_no = m.district_no AND s.moment = m.moment
),
followed AS (SELECT *, lag(leader) OVER (PARTITION BY state, district ORDER BY reported_at) AS previous FROM standings)
SELECT state, district, reported_at, previous, leader, votes, dem_prop, rep_prop, other_prop
FROM followed
WHERE leader IS DISTINCT FROM previous
