"""Analysis of variance and flag correlations against direct calculations. All rows are made up."""

import math
from fractions import Fraction

import numpy as np
import pytest

from vitreo.functions.f_test import f_tail
from vitreo.functions.png import decode
from vitreo.operators.analysis import flag_correlations, variance_analysis
from vitreo.operators.cohort import CODES, DX, typed_exams
from vitreo.plans import cohort_reports as cr
from vitreo.sources.tables import read_table


def exact_tail(statistic, between, within):
    """Closed form for an even ``between``: a finite sum of a binomial series, in exact fractions but for the last power."""
    x = Fraction(within) / (Fraction(within) + between * Fraction(statistic))
    term, total = Fraction(1), Fraction(1)
    for k in range(1, between // 2):
        term *= (1 - x) * (Fraction(within, 2) + k - 1) / k
        total += term
    return math.exp(within / 2 * (math.log(x.numerator) - math.log(x.denominator))) * float(total)


@pytest.mark.parametrize("between, within", [(2, 5), (4, 60), (6, 1001), (6, 200_000), (8, 30)])
def test_tail_equals_the_closed_form(between, within):
    for statistic in (0, 0.01, 0.5, 1, 1.7, 5, 40, 90):
        assert f_tail(statistic, between, within) == pytest.approx(exact_tail(statistic, between, within), rel=1e-7, abs=1e-290)


def test_tail_for_odd_degrees_and_very_large_tables():
    for t in (0.1, 1.0, 12.7062047):  # with one and one degree, F is the square of a Cauchy variable
        assert f_tail(t * t, 1, 1) == pytest.approx(1 - 2 / math.pi * math.atan(t), rel=1e-9)
    for z in (0.3, 1.96, 6.0):  # with endless rows, F is the square of a normal variable
        assert f_tail(z * z, 1, 10**10) == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-6)
        assert f_tail(z * z, 1, 4 * 10**6) == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-4)


def test_variance_is_split_as_in_a_plain_loop(spark, sf001):
    rows = [(r.age_group, r.label_count) for r in typed_exams(read_table(spark, sf001, "exam_records")).collect()
            if r.label_count is not None]
    groups = {g: [v for k, v in rows if k == g] for g in {k for k, _ in rows}}
    mean = sum(v for _, v in rows) / len(rows)
    means = {g: sum(vs) / len(vs) for g, vs in groups.items()}
    b = sum((means[g] - mean) ** 2 for g, _ in rows) / (len(groups) - 1)
    w = sum((v - means[g]) ** 2 for g, v in rows) / (len(rows) - len(groups))
    (found,) = cr.diagnosis_count_anova(spark, sf001).collect()
    assert (found.df_between, found.df_within) == (len(groups) - 1, len(rows) - len(groups))
    assert found.f_statistic == pytest.approx(b / w, rel=1e-9)
    assert found.p_value == pytest.approx(f_tail(b / w, found.df_between, found.df_within), abs=1e-9)


def test_nothing_to_divide_by(spark):
    for rows, wanted in (([("a", 1), ("b", 2)], (1, 0, None, None)), ([("a", 1), ("a", 2)], (0, 1, None, None)),
                         ([("a", 1), ("a", 1), (None, 2), ("b", None)], (1, 1, None, None)), ([], (0, 0, None, None))):
        assert tuple(variance_analysis(spark.createDataFrame(rows, "g string, v int"), "v", "g").first()) == wanted


def test_correlations_without_variety_are_null(spark):
    rows = [([0.1, 1.0], 1, 1), ([0.1, 2.0], 0, 1), ([0.1, 4.0], 0, None), ([0.1, 9.0], 2, None)]
    table = spark.createDataFrame(rows, "v array<double>, p int, q int")
    found = {(r.feature, r.label): (r.files, r.correlation) for r in flag_correlations(table, {"v": 2}, {"p": "P", "q": "Q"}).collect()}
    assert found["v_0", "P"] == (3, None) and found["v_0", "Q"] == found["v_1", "Q"] == (2, None)
    assert found["v_1", "P"] == (3, pytest.approx(np.corrcoef([1, 2, 4], [1, 0, 0])[0, 1]))
    assert {r.files for r in flag_correlations(table.limit(0), {"v": 2}, {"p": "P"}).collect()} == {0}
