"""Student's t against closed forms and table values."""

import numpy as np

from votelens.operators.distributions import t_quantile, t_two_sided_p


def test_p_values_equal_the_closed_forms():
    t = np.array([0.0, 1e-6, 0.5, -2.0, 30.0, 1e5])
    assert np.allclose(t_two_sided_p(t, 1), 1 - 2 / np.pi * np.arctan(np.abs(t)), rtol=1e-9, atol=0)
    root = np.sqrt(2 + t ** 2)
    assert np.allclose(t_two_sided_p(t, 2), 2 / (root * (root + np.abs(t))), rtol=1e-11, atol=0)


def test_many_degrees_of_freedom_approach_the_normal_distribution():
    assert np.allclose(t_two_sided_p([1.959963984540054, 5.0], 1e8), [0.05, 5.733031e-07], rtol=1e-6)


def test_quantiles_equal_table_values():
    found = t_quantile(0.975, np.array([1, 2, 10, 100, 0, np.nan]))
    assert np.allclose(found[:4], [12.7062047362, 4.3026527297, 2.2281388520, 1.9839715185], rtol=1e-9)
    assert np.isnan(found[4:]).all()


def test_undefined_statistics_have_no_p_value():
    assert np.isnan(t_two_sided_p([np.nan, 1.0, 1.0], [5, 0, np.inf])).all()
