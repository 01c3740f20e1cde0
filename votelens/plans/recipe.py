"""Parameters of the election study: parties, quirks of the feed and the census feature specification.

Operators never hard-code these; the study's jobs pass them in.
"""

from __future__ import annotations

from votelens.operators.aggregates import RatioFeature, cell_ids

# Outcome columns and the winner names, in declared level order.
SHARE_COLUMNS = ("dem_prop", "rep_prop", "other_prop")
PARTY_NAMES = ("Democrat", "Republican", "Other")
MAJOR_PARTIES = ("Democrat", "Republican")
POSITIVE_PARTY = "Republican"
LABEL = "rep_won"
OUTCOME_COLUMNS = ("dem_prop", "rep_prop", "other_prop", "party_winner", "rep_won")

# States with a single at-large seat; their district number is 0.
AT_LARGE_STATES = ("ZA", "ZB", "ZC", "ZD", "ZE")

# The feed's known correction: in this state and district the Democratic votes
# arrive under `other`.
PATCH_STATE, PATCH_DISTRICT = "QE", "4"

# Code of the statewide line, which is not a county.
STATEWIDE_CODES = ("0400000000",)

SURVEY_YEAR = 2018
COUNTS_YEAR = 2010
COUNTY = "county"
DISTRICT = "congressional district"

TOTAL_POP_CELL = "P002001"
RURAL_POP_CELL = "P002005"


def _r(a: int, b: int) -> list[int]:
    return list(range(a, b + 1))


def feature_spec(geography: str) -> list[RatioFeature]:
    """The 19 survey features (plus the two kept totals) of a geography, in table order.

    The Black population comes from B01001B at county grain and B02001 cell 3 at
    district grain.  The white education shares divide by all adults 25 and up.
    """
    black = cell_ids("B01001B", [1]) if geography == COUNTY else cell_ids("B02001", [3])
    adults = "B15003_001"
    return [
        RatioFeature("total_pop", cell_ids("B01001", [1])),
        RatioFeature("cit_vote_pop", cell_ids("B05003", [9, 11, 20, 22])),
        RatioFeature("under_29_prop", cell_ids("B01001", _r(3, 11) + _r(27, 35)), "total_pop"),
        RatioFeature("over_65_prop", cell_ids("B01001", _r(20, 25) + _r(44, 49)), "total_pop"),
        RatioFeature("female_prop", cell_ids("B01001", [26]), "total_pop"),
        RatioFeature("median_age", cell_ids("B01002", [1])),
        RatioFeature("white_prop", cell_ids("B01001H", [1]), "total_pop"),
        RatioFeature("black_prop", black, "total_pop"),
        RatioFeature("hispanic_prop", cell_ids("B01001I", [1]), "total_pop"),
        RatioFeature("foreign_born_prop", cell_ids("B05002", [13]), "total_pop"),
        RatioFeature("med_HH_inc", cell_ids("B19013", [1])),
        RatioFeature("unemp_prop", cell_ids("B23025", [5]), "B23025_003"),
        RatioFeature("no_hs_prop", cell_ids("B15003", _r(2, 16)), adults),
        RatioFeature("no_bach_prop", cell_ids("B15003", _r(2, 21)), adults),
        RatioFeature("grad_plus_prop", cell_ids("B15003", _r(23, 25)), adults),
        RatioFeature("wht_no_hs_prop", cell_ids("C15002H", [3, 8]), adults),
        RatioFeature("wht_no_bach_prop", cell_ids("C15002H", _r(3, 5) + _r(8, 10)), adults),
        RatioFeature("wht_bach_plus_prop", cell_ids("C15002H", [6, 11]), adults),
        RatioFeature("gini_idx", cell_ids("B19083", [1])),
    ]


KEPT_TOTALS = ("total_pop", "cit_vote_pop")

# The 19 model inputs, in table order.
INPUTS = (
    "under_29_prop", "over_65_prop", "female_prop", "median_age", "white_prop", "black_prop",
    "hispanic_prop", "foreign_born_prop", "med_HH_inc", "unemp_prop", "no_hs_prop", "no_bach_prop",
    "grad_plus_prop", "wht_no_hs_prop", "wht_no_bach_prop", "wht_bach_plus_prop", "gini_idx",
    "rural_prop", "density",
)

FEATURE_COLUMNS = (
    "total_pop", "cit_vote_pop", "under_29_prop", "over_65_prop", "female_prop", "median_age",
    "white_prop", "black_prop", "hispanic_prop", "foreign_born_prop", "med_HH_inc", "unemp_prop",
    "no_hs_prop", "no_bach_prop", "grad_plus_prop", "wht_no_hs_prop", "wht_no_bach_prop",
    "wht_bach_plus_prop", "gini_idx", "rural_prop", "density",
)

# Split parameters of the study.
SPLIT_SEED = 3245
TRAIN_RATIO = 0.7
THREE_WAY_SEED = 42
MARGIN_BREAKS = tuple(i / 10 for i in range(11))
