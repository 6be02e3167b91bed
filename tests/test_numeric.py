"""The two decimal rounding rules against Python's and NumPy's own."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadspark.functions.numeric import clip, round_exact, round_scaled


def _rounded(spark, values, digits):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    rows = df.select("x", round_exact("x", digits).alias("e"),
                     round_scaled("x", digits).alias("s")).collect()
    return [(r.x, r.e, r.s) for r in rows]


def test_worked_examples(spark):
    got = {(x, d): (e, s) for d in (1, 4) for x, e, s in _rounded(spark, [0.15, 0.12345], d)}
    assert got[(0.15, 1)] == (0.1, 0.2)
    assert got[(0.12345, 4)] == (0.1235, 0.1234)


def test_decimal_ties_match_python_and_numpy(spark):
    # Many decimal ties at 1, 2 and 4 places, where the two rules disagree.
    values = [i / 1000.0 + 0.0005 for i in range(-2000, 2000)] + [i / 20.0 for i in range(-400, 400)]
    for digits in (1, 2, 4):
        for x, e, s in _rounded(spark, values, digits):
            assert e == round(x, digits), (x, digits)
            assert s == float(np.round(x, digits)) + 0.0, (x, digits)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50))
def test_random_values_match(spark, values):
    for x, e, s in _rounded(spark, values, 2):
        assert e == round(x, 2) + 0.0
        assert s == float(np.round(x, 2)) + 0.0


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (7.0,), (0.5,)], "x double")
    got = [r.c for r in df.select(clip("x", 0.0, 1.0).alias("c")).collect()]
    assert got == [None, 0.0, 1.0, 0.5]
    assert df.select(F.lit(1)).count() == 4
