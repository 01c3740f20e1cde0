-- District shares, winner and winning margin from the raw returns feed.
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
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY state, fipscode, district, office
        ORDER BY reported_at DESC NULLS LAST, total_votes DESC NULLS LAST, dem DESC NULLS LAST,
                 rep DESC NULLS LAST, other DESC NULLS LAST, county DESC NULLS LAST,
                 fipscode2 DESC NULLS LAST) AS rn
    FROM typed
),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
patched AS (
    SELECT state, county, fipscode, office, district, total_votes,
        CASE WHEN state = 'QE' AND district = '4' THEN other ELSE dem END AS dem,
        rep,
        CASE WHEN state = 'QE' AND district = '4' THEN NULL ELSE other END AS other
    FROM latest
),
clean AS (
    SELECT state, fipscode, district, total_votes,
        coalesce(dem, 0) AS dem, coalesce(rep, 0) AS rep, coalesce(other, 0) AS other
    FROM patched
    WHERE total_votes > 0
),
numbered AS (
    SELECT *,
        CASE WHEN state IN ('ZA', 'ZB', 'ZC', 'ZD', 'ZE') THEN 0
             ELSE CAST(trunc(TRY_CAST(district AS DOUBLE)) AS INTEGER) END AS district_no
    FROM clean
),
shares AS (
    SELECT state, district_no AS district,
        CAST(sum(dem) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS dem_prop,
        CAST(sum(rep) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS rep_prop,
        CAST(sum(other) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS other_prop
    FROM numbered
    WHERE district_no IS NOT NULL
    GROUP BY state, district_no
),
labelled AS (
    SELECT *,
        CASE WHEN dem_prop >= rep_prop AND dem_prop >= other_prop THEN 'Democrat'
             WHEN rep_prop >= other_prop THEN 'Republican'
             ELSE 'Other' END AS party_winner
    FROM shares
)
SELECT state, district, dem_prop, rep_prop, other_prop, party_winner,
    CAST(party_winner = 'Republican' AS INTEGER) AS rep_won,
    abs(rep_prop - dem_prop) AS margin
FROM labelled
WHERE party_winner IN ('Democrat', 'Republican')
