-- Per state: seats and counties won by each party and statewide shares.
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
),
district_winners_shares AS (
    SELECT state, CASE WHEN state IN ('ZA', 'ZB', 'ZC', 'ZD', 'ZE') THEN 0 ELSE CAST(trunc(TRY_CAST(district AS DOUBLE)) AS INTEGER) END AS district,
        CAST(sum(dem) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS dem_prop,
        CAST(sum(rep) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS rep_prop,
        CAST(sum(other) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS other_prop
    FROM clean
    WHERE (CASE WHEN state IN ('ZA', 'ZB', 'ZC', 'ZD', 'ZE') THEN 0 ELSE CAST(trunc(TRY_CAST(district AS DOUBLE)) AS INTEGER) END) IS NOT NULL
    GROUP BY ALL
),
district_winners_labelled AS (
    SELECT *,
        CASE WHEN dem_prop >= rep_prop AND dem_prop >= other_prop THEN 'Democrat'
             WHEN rep_prop >= other_prop THEN 'Republican'
             ELSE 'Other' END AS party_winner
    FROM district_winners_shares
),
district_winners AS (
    SELECT state, district, dem_prop, rep_prop, other_prop, party_winner,
        CAST(party_winner = 'Republican' AS INTEGER) AS rep_won
    FROM district_winners_labelled
    WHERE party_winner IN ('Democrat', 'Republican')
),
county_winners_shares AS (
    SELECT state, CAST(fipscode AS BIGINT) AS fipscode,
        CAST(sum(dem) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS dem_prop,
        CAST(sum(rep) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS rep_prop,
        CAST(sum(other) AS DOUBLE) / CAST(sum(total_votes) AS DOUBLE) AS other_prop
    FROM clean
    WHERE regexp_full_match(fipscode, '[0-9]+')
    GROUP BY ALL
),
county_winners_labelled AS (
    SELECT *,
        CASE WHEN dem_prop >= rep_prop AND dem_prop >= other_prop THEN 'Democrat'
             WHEN rep_prop >= other_prop THEN 'Republican'
             ELSE 'Other' END AS party_winner
    FROM county_winners_shares
),
county_winners AS (
    SELECT state, fipscode, dem_prop, rep_prop, other_prop, party_winner,
        CAST(party_winner = 'Republican' AS INTEGER) AS rep_won
    FROM county_winners_labelled
    WHERE party_winner IN ('Democrat', 'Republican')
),
names AS (SELECT state, max(state_name) AS state_name FROM state_codes GROUP BY state),
sh AS (SELECT state, sum(dem) AS d, sum(rep) AS r, sum(total_votes) AS t FROM clean WHERE fipscode <> '0400000000' GROUP BY state),
dw AS (SELECT state, count(*) FILTER (WHERE party_winner = 'Republican') AS districts_rep, count(*) FILTER (WHERE party_winner = 'Democrat') AS districts_dem FROM district_winners GROUP BY state),
cw AS (SELECT state, count(*) FILTER (WHERE party_winner = 'Republican') AS counties_rep, count(*) FILTER (WHERE party_winner = 'Democrat') AS counties_dem FROM county_winners GROUP BY state),
st AS (SELECT DISTINCT state FROM clean)
SELECT st.state, names.state_name,
    CAST(coalesce(districts_rep, 0) AS BIGINT) AS districts_rep, CAST(coalesce(districts_dem, 0) AS BIGINT) AS districts_dem,
    CAST(coalesce(counties_rep, 0) AS BIGINT) AS counties_rep, CAST(coalesce(counties_dem, 0) AS BIGINT) AS counties_dem,
    CAST(sh.d AS DOUBLE) / NULLIF(CAST(sh.t AS DOUBLE), 0) AS dem_share, CAST(sh.r AS DOUBLE) / NULLIF(CAST(sh.t AS DOUBLE), 0) AS rep_share
FROM st LEFT JOIN names USING (state) LEFT JOIN dw USING (state) LEFT JOIN cw USING (state) LEFT JOIN sh USING (state)
