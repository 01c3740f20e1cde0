-- The ROC threshold nearest the top-left corner per split.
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
cf_cells AS (
    SELECT geoid, max(name) AS name,
        max(CASE WHEN variable = 'B01001_001' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_001",
        max(CASE WHEN variable = 'B05003_009' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B05003_009",
        max(CASE WHEN variable = 'B05003_011' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B05003_011",
        max(CASE WHEN variable = 'B05003_020' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B05003_020",
        max(CASE WHEN variable = 'B05003_022' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B05003_022",
        max(CASE WHEN variable = 'B01001_003' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_003",
        max(CASE WHEN variable = 'B01001_004' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_004",
        max(CASE WHEN variable = 'B01001_005' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_005",
        max(CASE WHEN variable = 'B01001_006' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_006",
        max(CASE WHEN variable = 'B01001_007' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_007",
        max(CASE WHEN variable = 'B01001_008' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_008",
        max(CASE WHEN variable = 'B01001_009' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_009",
        max(CASE WHEN variable = 'B01001_010' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_010",
        max(CASE WHEN variable = 'B01001_011' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_011",
        max(CASE WHEN variable = 'B01001_027' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_027",
        max(CASE WHEN variable = 'B01001_028' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_028",
        max(CASE WHEN variable = 'B01001_029' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_029",
        max(CASE WHEN variable = 'B01001_030' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_030",
        max(CASE WHEN variable = 'B01001_031' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_031",
        max(CASE WHEN variable = 'B01001_032' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_032",
        max(CASE WHEN variable = 'B01001_033' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_033",
        max(CASE WHEN variable = 'B01001_034' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_034",
        max(CASE WHEN variable = 'B01001_035' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_035",
        max(CASE WHEN variable = 'B01001_020' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_020",
        max(CASE WHEN variable = 'B01001_021' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_021",
        max(CASE WHEN variable = 'B01001_022' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_022",
        max(CASE WHEN variable = 'B01001_023' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_023",
        max(CASE WHEN variable = 'B01001_024' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_024",
        max(CASE WHEN variable = 'B01001_025' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_025",
        max(CASE WHEN variable = 'B01001_044' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_044",
        max(CASE WHEN variable = 'B01001_045' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_045",
        max(CASE WHEN variable = 'B01001_046' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_046",
        max(CASE WHEN variable = 'B01001_047' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_047",
        max(CASE WHEN variable = 'B01001_048' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_048",
        max(CASE WHEN variable = 'B01001_049' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_049",
        max(CASE WHEN variable = 'B01001_026' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001_026",
        max(CASE WHEN variable = 'B01002_001' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01002_001",
        max(CASE WHEN variable = 'B01001H_001' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001H_001",
        max(CASE WHEN variable = 'B01001B_001' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001B_001",
        max(CASE WHEN variable = 'B01001I_001' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B01001I_001",
        max(CASE WHEN variable = 'B05002_013' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B05002_013",
        max(CASE WHEN variable = 'B19013_001' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B19013_001",
        max(CASE WHEN variable = 'B23025_005' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B23025_005",
        max(CASE WHEN variable = 'B23025_003' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B23025_003",
        max(CASE WHEN variable = 'B15003_002' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_002",
        max(CASE WHEN variable = 'B15003_003' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_003",
        max(CASE WHEN variable = 'B15003_004' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_004",
        max(CASE WHEN variable = 'B15003_005' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_005",
        max(CASE WHEN variable = 'B15003_006' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_006",
        max(CASE WHEN variable = 'B15003_007' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_007",
        max(CASE WHEN variable = 'B15003_008' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_008",
        max(CASE WHEN variable = 'B15003_009' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_009",
        max(CASE WHEN variable = 'B15003_010' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_010",
        max(CASE WHEN variable = 'B15003_011' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_011",
        max(CASE WHEN variable = 'B15003_012' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_012",
        max(CASE WHEN variable = 'B15003_013' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_013",
        max(CASE WHEN variable = 'B15003_014' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_014",
        max(CASE WHEN variable = 'B15003_015' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_015",
        max(CASE WHEN variable = 'B15003_016' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_016",
        max(CASE WHEN variable = 'B15003_001' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_001",
        max(CASE WHEN variable = 'B15003_017' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_017",
        max(CASE WHEN variable = 'B15003_018' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_018",
        max(CASE WHEN variable = 'B15003_019' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_019",
        max(CASE WHEN variable = 'B15003_020' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_020",
        max(CASE WHEN variable = 'B15003_021' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_021",
        max(CASE WHEN variable = 'B15003_023' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_023",
        max(CASE WHEN variable = 'B15003_024' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_024",
        max(CASE WHEN variable = 'B15003_025' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B15003_025",
        max(CASE WHEN variable = 'C15002H_003' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "C15002H_003",
        max(CASE WHEN variable = 'C15002H_008' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "C15002H_008",
        max(CASE WHEN variable = 'C15002H_004' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "C15002H_004",
        max(CASE WHEN variable = 'C15002H_005' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "C15002H_005",
        max(CASE WHEN variable = 'C15002H_009' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "C15002H_009",
        max(CASE WHEN variable = 'C15002H_010' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "C15002H_010",
        max(CASE WHEN variable = 'C15002H_006' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "C15002H_006",
        max(CASE WHEN variable = 'C15002H_011' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "C15002H_011",
        max(CASE WHEN variable = 'B19083_001' THEN (CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) END) AS "B19083_001"
    FROM survey_cells
    WHERE geography = 'county' AND year = 2018
    GROUP BY geoid
),
cf_counts AS (
    SELECT geoid,
        max(CASE WHEN variable = 'P002001' THEN value END) AS total,
        max(CASE WHEN variable = 'P002005' THEN value END) AS rural
    FROM census_counts
    WHERE geography = 'county' AND year = 2010
    GROUP BY geoid
),
cf_areas AS (
    SELECT geoid, max(aland) AS aland FROM land_areas WHERE geography = 'county' GROUP BY geoid
),
cf_base AS (
    SELECT c.geoid, c.name,
        CAST(("B01001_001") AS DOUBLE) AS total_pop,
        CAST(("B05003_009" + "B05003_011" + "B05003_020" + "B05003_022") AS DOUBLE) AS cit_vote_pop,
        CAST(("B01001_003" + "B01001_004" + "B01001_005" + "B01001_006" + "B01001_007" + "B01001_008" + "B01001_009" + "B01001_010" + "B01001_011" + "B01001_027" + "B01001_028" + "B01001_029" + "B01001_030" + "B01001_031" + "B01001_032" + "B01001_033" + "B01001_034" + "B01001_035") AS DOUBLE) / NULLIF(CAST(("B01001_001") AS DOUBLE), 0) AS under_29_prop,
        CAST(("B01001_020" + "B01001_021" + "B01001_022" + "B01001_023" + "B01001_024" + "B01001_025" + "B01001_044" + "B01001_045" + "B01001_046" + "B01001_047" + "B01001_048" + "B01001_049") AS DOUBLE) / NULLIF(CAST(("B01001_001") AS DOUBLE), 0) AS over_65_prop,
        CAST(("B01001_026") AS DOUBLE) / NULLIF(CAST(("B01001_001") AS DOUBLE), 0) AS female_prop,
        CAST(("B01002_001") AS DOUBLE) AS median_age,
        CAST(("B01001H_001") AS DOUBLE) / NULLIF(CAST(("B01001_001") AS DOUBLE), 0) AS white_prop,
        CAST(("B01001B_001") AS DOUBLE) / NULLIF(CAST(("B01001_001") AS DOUBLE), 0) AS black_prop,
        CAST(("B01001I_001") AS DOUBLE) / NULLIF(CAST(("B01001_001") AS DOUBLE), 0) AS hispanic_prop,
        CAST(("B05002_013") AS DOUBLE) / NULLIF(CAST(("B01001_001") AS DOUBLE), 0) AS foreign_born_prop,
        CAST(("B19013_001") AS DOUBLE) AS med_HH_inc,
        CAST(("B23025_005") AS DOUBLE) / NULLIF(CAST("B23025_003" AS DOUBLE), 0) AS unemp_prop,
        CAST(("B15003_002" + "B15003_003" + "B15003_004" + "B15003_005" + "B15003_006" + "B15003_007" + "B15003_008" + "B15003_009" + "B15003_010" + "B15003_011" + "B15003_012" + "B15003_013" + "B15003_014" + "B15003_015" + "B15003_016") AS DOUBLE) / NULLIF(CAST("B15003_001" AS DOUBLE), 0) AS no_hs_prop,
        CAST(("B15003_002" + "B15003_003" + "B15003_004" + "B15003_005" + "B15003_006" + "B15003_007" + "B15003_008" + "B15003_009" + "B15003_010" + "B15003_011" + "B15003_012" + "B15003_013" + "B15003_014" + "B15003_015" + "B15003_016" + "B15003_017" + "B15003_018" + "B15003_019" + "B15003_020" + "B15003_021") AS DOUBLE) / NULLIF(CAST("B15003_001" AS DOUBLE), 0) AS no_bach_prop,
        CAST(("B15003_023" + "B15003_024" + "B15003_025") AS DOUBLE) / NULLIF(CAST("B15003_001" AS DOUBLE), 0) AS grad_plus_prop,
        CAST(("C15002H_003" + "C15002H_008") AS DOUBLE) / NULLIF(CAST("B15003_001" AS DOUBLE), 0) AS wht_no_hs_prop,
        CAST(("C15002H_003" + "C15002H_004" + "C15002H_005" + "C15002H_008" + "C15002H_009" + "C15002H_010") AS DOUBLE) / NULLIF(CAST("B15003_001" AS DOUBLE), 0) AS wht_no_bach_prop,
        CAST(("C15002H_006" + "C15002H_011") AS DOUBLE) / NULLIF(CAST("B15003_001" AS DOUBLE), 0) AS wht_bach_plus_prop,
        CAST(("B19083_001") AS DOUBLE) AS gini_idx,
        n.total, n.rural, a.aland
    FROM cf_cells c
    LEFT JOIN cf_counts n ON n.geoid = c.geoid
    LEFT JOIN cf_areas a ON a.geoid = c.geoid
),
cf AS (
    SELECT geoid, name, total_pop, cit_vote_pop, under_29_prop, over_65_prop, female_prop, median_age, white_prop, black_prop, hispanic_prop, foreign_born_prop, med_HH_inc, unemp_prop, no_hs_prop, no_bach_prop, grad_plus_prop, wht_no_hs_prop, wht_no_bach_prop, wht_bach_plus_prop, gini_idx,
        CAST(rural AS DOUBLE) / NULLIF(total, 0) AS rural_prop,
        total_pop / NULLIF(aland / 2589988.110336, 0) AS density
    FROM cf_base
),
cj AS (
    SELECT w.state, split_part(f.name, ',', 1) AS county, w.fipscode, w.dem_prop, w.rep_prop, w.other_prop, w.party_winner, w.rep_won, f.total_pop, f.cit_vote_pop, f.under_29_prop, f.over_65_prop, f.female_prop, f.median_age, f.white_prop, f.black_prop, f.hispanic_prop, f.foreign_born_prop, f.med_HH_inc, f.unemp_prop, f.no_hs_prop, f.no_bach_prop, f.grad_plus_prop, f.wht_no_hs_prop, f.wht_no_bach_prop, f.wht_bach_plus_prop, f.gini_idx, f.rural_prop, f.density
    FROM county_winners w JOIN cf f ON w.fipscode = TRY_CAST(f.geoid AS BIGINT)
    WHERE w.fipscode <> 400000000
),
ct AS (SELECT * FROM cj WHERE NOT (state IS NULL OR county IS NULL OR fipscode IS NULL OR party_winner IS NULL OR rep_won IS NULL OR dem_prop IS NULL OR isnan(dem_prop) OR rep_prop IS NULL OR isnan(rep_prop) OR other_prop IS NULL OR isnan(other_prop) OR total_pop IS NULL OR isnan(total_pop) OR cit_vote_pop IS NULL OR isnan(cit_vote_pop) OR under_29_prop IS NULL OR isnan(under_29_prop) OR over_65_prop IS NULL OR isnan(over_65_prop) OR female_prop IS NULL OR isnan(female_prop) OR median_age IS NULL OR isnan(median_age) OR white_prop IS NULL OR isnan(white_prop) OR black_prop IS NULL OR isnan(black_prop) OR hispanic_prop IS NULL OR isnan(hispanic_prop) OR foreign_born_prop IS NULL OR isnan(foreign_born_prop) OR med_HH_inc IS NULL OR isnan(med_HH_inc) OR unemp_prop IS NULL OR isnan(unemp_prop) OR no_hs_prop IS NULL OR isnan(no_hs_prop) OR no_bach_prop IS NULL OR isnan(no_bach_prop) OR grad_plus_prop IS NULL OR isnan(grad_plus_prop) OR wht_no_hs_prop IS NULL OR isnan(wht_no_hs_prop) OR wht_no_bach_prop IS NULL OR isnan(wht_no_bach_prop) OR wht_bach_plus_prop IS NULL OR isnan(wht_bach_plus_prop) OR gini_idx IS NULL OR isnan(gini_idx) OR rural_prop IS NULL OR isnan(rural_prop) OR density IS NULL OR isnan(density))),
sp AS (
    SELECT ct.*,
        row_number() OVER (PARTITION BY rep_won ORDER BY CAST(('0x' || substr(md5('3245:' || CAST(fipscode AS VARCHAR)), 1, 15)) AS BIGINT), fipscode) - 1 AS rk,
        count(*) OVER (PARTITION BY rep_won) AS n_class
    FROM ct
),
split AS (
    SELECT * EXCLUDE (rk, n_class),
        CASE WHEN rk < round_even(CAST(0.7 AS DOUBLE) * n_class, 0) THEN 'train' ELSE 'valid' END AS split
    FROM sp
),
sc AS (SELECT fipscode, split, rep_won, rural_prop AS score FROM split),
ps AS (
    SELECT split, score, count(*) FILTER (WHERE rep_won = 1) AS p, count(*) FILTER (WHERE rep_won = 0) AS q
    FROM sc WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL
),
tc AS (
    SELECT split, score, p, q,
        CAST(sum(p) OVER (PARTITION BY split ORDER BY score DESC) AS BIGINT) AS tp,
        CAST(sum(q) OVER (PARTITION BY split ORDER BY score DESC) AS BIGINT) AS fp,
        CAST(sum(p) OVER (PARTITION BY split) AS BIGINT) AS pos,
        CAST(sum(q) OVER (PARTITION BY split) AS BIGINT) AS neg,
        lead(score) OVER (PARTITION BY split ORDER BY score DESC) AS next_score
    FROM ps
),
roc AS (
    SELECT split, coalesce((score + next_score) / 2, CAST('-inf' AS DOUBLE)) AS threshold,
        tp / NULLIF(pos, 0) AS sensitivity, 1 - fp / NULLIF(neg, 0) AS specificity
    FROM tc
    UNION ALL
    SELECT DISTINCT split, CAST('inf' AS DOUBLE), 0.0, 1.0 FROM tc
),
auc AS (SELECT split, sum(q * (tp - p + 0.5 * p)) / (max(pos) * max(neg)) AS auc FROM tc GROUP BY split),
best AS (
    SELECT split, threshold, sensitivity, specificity,
        (1 - sensitivity) * (1 - sensitivity) + (1 - specificity) * (1 - specificity) AS distance
    FROM roc WHERE isfinite(threshold)
)
SELECT split, threshold, sensitivity, specificity, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY distance, threshold) AS rn FROM best) WHERE rn = 1
