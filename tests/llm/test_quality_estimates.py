"""The robust estimates of the quality rules against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import quality

SIZE = len(quality.VECTOR)
SPREAD = np.diag(np.square(list(quality.VECTOR.values())))


def vectors(spark, values):
    names = [f"x_{i}" for i in range(SIZE)]
    return spark.createDataFrame([(7, *map(float, v)) for v in values], f"family long, {', '.join(f'{n} double' for n in names)}")


def factor(row):
    found = np.zeros((SIZE, SIZE))
    for i in range(SIZE):
        for j in range(i + 1):
            found[i, j] = row[f"l_{i}_{j}"]
    return found


def concentrated(values, mean, covariance):
    """The plain form of one concentration step."""
    away = values - mean
    distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
    near = values[distance <= np.sort(distance)[int(np.ceil(quality.BULK * len(values))) - 1]]
    return near.mean(axis=0), np.cov(near.T, bias=True) + SPREAD


def test_steps_from_every_start_equal_plain_steps(spark):
    draw = np.random.default_rng(5)
    values = np.vstack([draw.normal(0, 0.3, (300, SIZE)), draw.normal(2, 0.05, (90, SIZE))])
    rows = vectors(spark, values)
    starts = quality._starts(rows)
    plain = {r.start: (np.array([r[f"mean_{i}"] for i in range(SIZE)]), SPREAD) for r in starts.collect()}
    assert len(plain) == quality.DRAWN + 1
    assert all((values == mean).all(axis=1).any() for start, (mean, _) in plain.items() if start)
    estimates = starts
    for _ in range(2):
        estimates = quality._concentrated(rows, estimates)
        plain = {start: concentrated(values, *estimate) for start, estimate in plain.items()}
    for row in estimates.collect():
        mean, covariance = plain[row.start]
        assert np.allclose([row[f"mean_{i}"] for i in range(SIZE)], mean)
        assert np.allclose(factor(row) @ factor(row).T, covariance)
    best = quality.smallest_determinant(estimates).collect()
    determinants = {start: np.linalg.det(covariance) for start, (_, covariance) in plain.items()}
    assert len(best) == 1 and determinants[best[0].start] == pytest.approx(min(determinants.values()))


def test_short_texts_of_symbols_go_and_short_plain_ones_stay(spark):
    # Texts made up for the test.
    words = "river stone quiet morning garden letter window yellow simple market winter doctor".split()
    plain = [" ".join(np.random.default_rng(k).permutation(words)) + f" {'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}." for k in range(100)]
    odd = " ".join(f"$$${w}$$$" for w in words)
    rows = spark.createDataFrame(list(enumerate([*plain, odd])), "doc_id long, text string")
    found = quality.quality_verdicts(rows.withColumns({"lang": F.lit("en"), "source": F.lit("made up")}))
    assert [r.doc_id for r in found.filter("NOT kept").collect()] == [100]
