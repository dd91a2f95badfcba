"""Linked datasets and the prognostic model against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from cohortkit.operators.proportional_hazards import NoSingleMaximumError, fit_hazards


def month(text):
    found = re.fullmatch("(0?[1-9]|1[0-2])/([0-9]{4})", text or "")
    return dt.date(int(found[2]), int(found[1]), 15) if found else None


def partial_likelihood(rows, beta):
    """Breslow's log partial likelihood, participant by participant."""
    total = 0.0
    for stratum, time, event, *x in rows:
        if event:
            at_risk = [np.exp(np.dot(beta, r[3:])) for r in rows if r[0] == stratum and r[1] >= time]
            total += np.dot(beta, x) - np.log(sum(at_risk))
    return total


def test_hazards_are_at_the_maximum(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(80):
        age, stage = float(rng.integers(40, 90)), float(rng.integers(0, 3))
        time = int(rng.exponential(40 / np.exp(0.03 * (age - 65) + 0.4 * stage)))
        rows.append(("ab"[i % 2], time, bool(rng.random() < 0.7), age, stage))
    people = spark.createDataFrame(rows, "study string, time int, event boolean, age double, stage double")
    found = {r.covariate: r for r in fit_hazards(people, "study", ["age", "stage"]).collect()}
    beta = np.array([found["age"].coefficient, found["stage"].coefficient])
    steps = np.diag([1e-4, 1e-3])
    value = lambda *moves: partial_likelihood(rows, beta + sum(moves))
    slope = [(value(s) - value(-s)) / (2 * s.sum()) for s in steps]
    assert np.allclose(slope, 0, atol=1e-3)
    information = [[-(value(a, b) - value(a, -b) - value(-a, b) + value(-a, -b)) / (4 * a.sum() * b.sum()) for b in steps] for a in steps]
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    assert np.allclose(errors, [found["age"].standard_error, found["stage"].standard_error], rtol=1e-3)
    assert found["age"].n_participants == 80 and found["age"].n_events == sum(r[2] for r in rows)


def test_hazards_without_a_maximum(spark):
    # Whoever has x = 1 has the event first, so the likelihood rises with the coefficient for ever.
    rows = [("a", t, True, float(t < 5)) for t in range(10)]
    people = spark.createDataFrame(rows, "study string, time int, event boolean, x double")
    with pytest.raises(NoSingleMaximumError):
        fit_hazards(people, "study", ["x"])
    with pytest.raises(NoSingleMaximumError):
        fit_hazards(people.withColumn("y", people.x), "study", ["x", "y"])
