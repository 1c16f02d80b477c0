"""The distributed exact percentile against a brute-force computation on the driver."""

import math
import random

import pytest

from fundscope.operators.percentile import approx_percentile, exact_percentile


def brute(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    pos = p * (len(xs) - 1)
    i = math.floor(pos)
    f = pos - i
    j = min(i + 1, len(xs) - 1)
    return xs[i] if xs[i] == xs[j] else xs[i] + f * (xs[j] - xs[i])


@pytest.mark.parametrize("case", ["spread", "ties", "clamped", "tiny", "empty"])
@pytest.mark.parametrize("max_distinct", [100_000, 7])
def test_exact_percentile_matches_brute_force(spark, case, max_distinct):
    rnd = random.Random(7)
    if case == "spread":
        values = [round(math.exp(rnd.gauss(15, 2)), 2) for _ in range(5000)] + [None] * 20
    elif case == "ties":
        values = [float(rnd.randint(0, 30)) for _ in range(3000)]
    elif case == "clamped":
        values = [min(1e10, round(math.exp(rnd.gauss(20, 2.5)), 2)) for _ in range(4000)]
    elif case == "tiny":
        values = [1.0, 2.0, 3.0, 100.0, None]
    else:
        values = [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    got = exact_percentile(df, "v", 0.99, max_distinct=max_distinct, buckets=16)
    want = brute(values, 0.99)
    assert got == want


def test_tiny_example_value(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (100.0,), (None,)], "v double")
    assert abs(exact_percentile(df, "v", 0.99) - 97.09) < 1e-9


def test_approx_percentile_rank_error(spark):
    rnd = random.Random(3)
    values = [rnd.random() * 1e6 for _ in range(20000)]
    row = approx_percentile(spark.createDataFrame([(v,) for v in values], "v double"), "v", 0.99).first()
    xs = sorted(values)
    rank = xs.index(row.p_approx)
    assert row.value_count == len(values)
    assert abs(rank - 0.99 * (len(xs) - 1)) <= 0.001 * len(xs)
