"""Next month's severity of every crisis, from earlier months alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgap.functions import columns as C

#: What a prediction is made of: a constant, the last value and the mean so far.
INPUTS = ["one", "previous", "usual"]
#: Weights before anything is learned, and how many rows they count for.
PRIOR, PRIOR_ROWS = np.array([0.0, 0.5, 0.5]), 20.0


def severity_history(feed: DataFrame) -> DataFrame:
    """One row per crisis and month with data, and one for the month after
    the last, with what was known before that month.

    ``feed``: valid crisis rows.  ``at`` counts months.
    """
    crisis = ["crisis_id", "iso3"]
    months = (feed.where("acaps_severity is not null").groupBy(*crisis, (F.col("year") * 12 + F.col("month") - 1).alias("at"))
              .agg(F.avg("acaps_severity").alias("actual")))
    coming = months.groupBy(*crisis).agg((F.max("at") + 1).alias("at")).withColumn("actual", F.lit(None).cast("double"))
    by_month = Window.partitionBy(*crisis).orderBy("at")
    return (months.unionByName(coming)
            .withColumns({"one": F.lit(1.0), "previous": F.lag("actual").over(by_month),
                          "usual": F.avg("actual").over(by_month.rowsBetween(Window.unboundedPreceding, -1))})
            .where("previous is not null"))


def monthly_weights(history: DataFrame) -> list[tuple[int, list[float]]]:
    """Least-squares weights of ``INPUTS`` for each month, learned from all
    crises in the months before it.

    Spark adds up the products that least squares needs, so one small row
    per calendar month reaches the driver, whatever the number of crises.
    """
    names = [*INPUTS, "actual"]
    products = [F.sum(F.col(a) * F.col(b)) for a in INPUTS for b in names]
    sums = {r[0]: np.array(r[1:], float).reshape(len(INPUTS), len(names)) for r in history.where("actual is not null").groupBy("at").agg(*products).collect()}
    months = sorted(r.at for r in history.select("at").distinct().collect())
    prior = PRIOR_ROWS * np.eye(len(INPUTS))
    seen, weights = np.column_stack([prior, prior @ PRIOR]), []
    for at in months:
        weights.append((at, np.linalg.solve(seen[:, :-1], seen[:, -1]).tolist()))
        seen = seen + sums.get(at, 0.0)
    return weights


def forecast_severity(feed: DataFrame) -> DataFrame:
    """Predicted beside actual severity, for every month of every crisis but
    its first, and for the month after its last.

    A month's own rows and later ones never touch its prediction.
    """
    history = severity_history(feed)
    weights = history.sparkSession.createDataFrame(monthly_weights(history), "at int, w array<double>")
    guess = sum((F.col("w")[i] * F.col(c) for i, c in enumerate(INPUTS)), F.lit(0.0))
    # rounded, as sums differ in their last digits between runs
    return history.join(weights, "at").select(
        "crisis_id", "iso3", C.year_month_text(F.floor(F.col("at") / 12), F.col("at") % 12 + 1).alias("year_month"),
        F.col("previous").alias("previous_severity"), C.clip(F.round(guess, 4), 0.5, 5.0).alias("predicted_severity"), F.col("actual").alias("actual_severity"))
