"""Laws that tie the experiments to the jobs that fit the same models."""

import pytest

from votelens.plans import modeling, preparation


def test_rules_cover_every_county(spark, small_dir):
    table = preparation.county_table(spark, small_dir)
    rules = modeling.tree_rules(spark, small_dir).collect()
    assert sum(table.filter(r.rule).count() for r in rules) == table.count() == sum(r.n + r.valid_rows for r in rules)
    errors = sum(r.valid_errors for r in rules) / sum(r.valid_rows for r in rules)
    assert errors == pytest.approx(modeling.tree_prune(spark, small_dir).first().valid_error)
