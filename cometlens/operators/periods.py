"""Periods at which a target's brightness repeats."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cometlens.operators.residuals import measured_points

# Points of one target closer in time than this many days are searched as one, which
# bounds a target's points by the calendar.  The fit itself uses every point.
SLOT_DAYS = 0.001

# Trial frequencies per 1 / (time span).
OVERSAMPLING = 8


def _explained(n, y, yc, ys, c, s, c2, s2):
    """Sum of squares that a constant, a cosine and a sine explain beyond the constant.

    Takes the sums of weights, of y, y cos, y sin, cos and sin, and those of cos and
    sin of the doubled angle.
    """
    cc, ss, cs = (n + c2) / 2 - c * c / n, (n - c2) / 2 - s * s / n, s2 / 2 - c * s / n
    yc, ys = yc - y * c / n, ys - y * s / n
    det = cc * ss - cs * cs
    # where all times share one phase line, cosine and sine are one regressor
    flat = det <= 1e-9 * n * n
    both = (ss * yc**2 + cc * ys**2 - 2 * cs * yc * ys) / np.where(flat, 1, det)
    return np.where(flat, np.where(cc + ss > 1e-9 * n, (yc**2 + ys**2) / np.maximum(cc + ss, 1e-300), 0), both)


def best_frequency(t: np.ndarray, w: np.ndarray, y: np.ndarray, low: float, high: float) -> float:
    """The frequency, from ``low`` to ``high`` per day, whose sinusoid explains most of ``y``.

    ``w`` are the numbers of points at the times ``t`` and ``y`` the sums of their values.
    """
    t = t - t.mean()
    step = 1 / (OVERSAMPLING * max(np.ptp(t), 1 / high))
    count = int(np.ceil((high - low) / step)) + 1
    fine = int(np.ceil(np.sqrt(count)))

    def power(start: np.ndarray, step: float, fine: int) -> np.ndarray:
        # exp(i a) exp(i b) = exp(i (a + b)): all frequencies follow from two short lists
        sums = np.zeros((3, len(start), fine), complex)
        for i in range(0, len(t), 8192):
            part = slice(i, i + 8192)
            coarse = np.exp(2j * np.pi * np.outer(start, t[part]))
            shift = np.exp(2j * np.pi * np.outer(t[part], step * np.arange(fine)))
            sums += (coarse * y[part]) @ shift, (coarse * w[part]) @ shift, (coarse**2 * w[part]) @ shift**2
        values, ones, doubled = sums
        return _explained(w.sum(), y.sum(), values.real, values.imag, ones.real, ones.imag, doubled.real, doubled.imag)

    grid = low + step * np.arange(fine * fine)
    found = power(grid[::fine], step, fine).ravel()[grid <= high]
    grid = grid[grid <= high]
    # look closer around everything that comes near the best
    near = grid[found >= 0.85 * found.max()]
    closer = power(near - step, step / 16, 33)
    trials = (near - step)[:, None] + step / 16 * np.arange(33)
    closer[(trials < low) | (trials > high)] = -1
    return float(trials.ravel()[closer.argmax()])


def fit_sinusoid(points: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares fit of a constant and a sinusoid of frequency ``f`` to ``y``, per key.

    All sums combine before the shuffle.  Returns ``n, power`` (the share of the
    variance explained) and ``amplitude`` (peak to peak).
    """
    angle = 2 * np.pi * F.col("f") * F.col("t")
    p = points.withColumns({"c": F.cos(angle), "s": F.sin(angle)})
    m = p.groupBy(*keys, "f").agg(
        F.count("*").alias("n"), F.var_pop("y").alias("yy"), F.var_pop("c").alias("cc"), F.var_pop("s").alias("ss"),
        F.covar_pop("c", "s").alias("cs"), F.covar_pop("y", "c").alias("yc"), F.covar_pop("y", "s").alias("ys"),
    )
    det = F.col("cc") * F.col("ss") - F.col("cs") * F.col("cs")
    total = F.col("cc") + F.col("ss")

    def solved(first: str, other: str, square: str) -> Column:
        both = (F.col(square) * F.col(first) - F.col("cs") * F.col(other)) / F.col("det")
        return F.when(F.col("det") > 1e-9, both).when(total > 1e-9, F.col(first) / total).otherwise(0.0)

    m = m.withColumn("det", det).withColumns({"a": solved("yc", "ys", "ss"), "b": solved("ys", "yc", "cc")})
    power = (F.col("a") * F.col("yc") + F.col("b") * F.col("ys")) / F.col("yy")
    return m.select(
        *keys, "f", "n", F.greatest(F.lit(0.0), F.least(F.lit(1.0), power)).alias("power"),
        (2 * F.sqrt(F.col("a") ** 2 + F.col("b") ** 2)).alias("amplitude"),
    )


def light_curve_periods(
    photometry: DataFrame, detections: DataFrame, ephemerides: DataFrame, targets: DataFrame,
    min_points: int = 30, low: float = 0.5, high: float = 12.0,
) -> DataFrame:
    """Per target, the period at which its brightness repeats best, between ``low`` and ``high`` cycles a day.

    Magnitudes are reduced to unit distances and to the mean of their target and
    filter.  Targets with fewer than ``min_points`` points or constant brightness give no row.
    """
    p = measured_points(photometry, detections, ephemerides, targets)
    p = p.select("objid", "band", F.col("obsjd").alias("t"), (F.col("mag") - 5.0 * F.log10(F.col("delta_pred") * F.col("rh_pred"))).alias("y"))
    means = p.groupBy("objid", "band").agg(F.avg("y").alias("mean"))
    p = p.join(means, ["objid", "band"]).select("objid", "t", (F.col("y") - F.col("mean")).alias("y"))
    enough = p.groupBy("objid").agg(F.count("*").alias("n"), F.var_pop("y").alias("v"), F.min("t").alias("t0"))
    enough = enough.where((F.col("n") >= min_points) & (F.col("v") > 1e-18)).select("objid", "t0")
    p = p.join(enough, "objid").withColumn("t", F.col("t") - F.col("t0")).drop("t0")
    slots = p.groupBy("objid", F.floor(F.col("t") / SLOT_DAYS)).agg(F.avg("t").alias("t"), F.count("*").alias("w"), F.sum("y").alias("y"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        t, w, y = (rows[c].to_numpy(float) for c in ("t", "w", "y"))
        return pd.DataFrame({"objid": rows["objid"].iloc[:1], "f": [best_frequency(t, w, y, low, high)]})

    best = slots.select("objid", "t", "w", "y").groupBy("objid").applyInPandas(search, "objid long, f double")
    fit = fit_sinusoid(p.join(best, "objid"), ["objid"])
    return fit.select("objid", "n", (24.0 / F.col("f")).alias("period_h"), "power", "amplitude")
