"""Cox proportional hazards models over any number of participants."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 50
CLOSE_ENOUGH = 1e-10


class NoSingleMaximumError(RuntimeError):
    """The data do not determine the coefficients."""


def fit_hazards(people: DataFrame, stratum: str, covariates: list[str]) -> DataFrame:
    """``covariate, coefficient, standard_error, n_participants, n_events`` of the model that fits
    ``people(stratum, time, event, *covariates)`` best, by Newton's method. Ties follow Breslow; each
    stratum has its own baseline hazard. No covariate may be NULL.

    A step needs only sums over the participants of each time and stratum. Spark adds these up, one
    row for each time comes to the driver, and running sums over them give the sets at risk.
    ``people`` is read once for each step, so it should be a stored table.
    """
    spark, k = people.sparkSession, len(covariates)
    summary = people.agg(F.count("*").alias("n"), F.count_if("event").alias("events"), *[f(c) for c in covariates for f in (F.avg, F.stddev_pop)]).first()
    if not summary.events or not all(summary[3::2]):
        raise NoSingleMaximumError("no events, or a covariate that is the same for all participants")
    # Coefficients are fitted on centred and scaled values, and scaled back in the end.
    scale = np.array(summary[3::2], float)
    x = [(F.col(c) - mean) / float(s) for c, mean, s in zip(covariates, summary[2::2], scale, strict=True)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log likelihood, its slope and the information at ``beta``."""
        score = sum((float(b) * v for b, v in zip(beta, x, strict=True)), F.lit(0.0))
        risk, event = F.exp(score), F.col("event").cast("int")
        wanted = [event, event * score, *[event * v for v in x], risk, *[risk * v for v in x], *[risk * x[i] * x[j] for i, j in pairs]]
        rows = people.groupBy(stratum, "time").agg(*[F.sum(c).alias(f"s{i}") for i, c in enumerate(wanted)]).orderBy(stratum, F.desc("time")).collect()
        likelihood, slope, information = 0.0, np.zeros(k), np.zeros((k, k))
        for name in dict.fromkeys(r[0] for r in rows):
            values = np.array([r[2:] for r in rows if r[0] == name], float)
            events, at_risk = values[:, 0], np.cumsum(values[:, 2 + k :], axis=0)
            total, first = at_risk[:, 0], at_risk[:, 1 : 1 + k] / at_risk[:, :1]
            second = np.zeros((len(values), k, k))
            for (i, j), column in zip(pairs, at_risk[:, 1 + k :].T, strict=True):
                second[:, i, j] = second[:, j, i] = column / total
            likelihood += values[:, 1].sum() - (events * np.log(total)).sum()
            slope += values[:, 2 : 2 + k].sum(axis=0) - events @ first
            information += np.einsum("t,tij->ij", events, second - first[:, :, None] * first[:, None, :])
        return likelihood, slope, information

    beta = np.zeros(k)
    likelihood, slope, information = sums(beta)
    for _ in range(MOST_STEPS):
        # Where the likelihood goes on rising without end, the information vanishes.
        if not np.isfinite(information).all() or np.linalg.eigvalsh(information)[0] < 1e-6:
            break
        step = np.linalg.solve(information, slope)
        if slope @ step < CLOSE_ENOUGH:
            errors = np.sqrt(np.diag(np.linalg.inv(information)))
            found = [(c, float(b / s), float(e / s), summary.n, summary.events) for c, b, e, s in zip(covariates, beta, errors, scale, strict=True)]
            return spark.createDataFrame(found, "covariate string, coefficient double, standard_error double, n_participants bigint, n_events bigint")
        tried = sums(beta + step)
        while not tried[0] >= likelihood - 1e-9 and np.abs(step).max() > 1e-12:
            step = step / 2
            tried = sums(beta + step)
        beta, (likelihood, slope, information) = beta + step, tried
    raise NoSingleMaximumError("the likelihood has no single finite maximum")
