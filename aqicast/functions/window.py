"""Serving windows as arrays: gap filling, features, sliding, and the fixed forest.

A serving window is an ``array<double>`` of the last ``n`` daily values, oldest
first. Everything here is a native higher-order Column expression, so a whole
recursive forecast runs inside one projection with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value given to missing days at the start of a window, before any real value.
DEFAULT_FILL = 50.0

# Feature names in model order, for value column ``aqi`` and 7 lags:
# aqi_lag_1 .. aqi_lag_7, aqi_rolling_mean_7, aqi_rolling_std_7.


def feature_names(prefix: str = "aqi", n_lags: int = 7) -> list[str]:
    """Model feature columns in their fixed order: lags newest first, then mean and std."""
    return [f"{prefix}_lag_{i}" for i in range(1, n_lags + 1)] + [
        f"{prefix}_rolling_mean_{n_lags}",
        f"{prefix}_rolling_std_{n_lags}",
    ]


def fill_window(values: Column, default: float = DEFAULT_FILL) -> Column:
    """Forward-fill nulls inside an oldest-first array; leading nulls take ``default``.

    Only the window itself is consulted: a gap takes the value of the slot before
    it, never older history.
    """
    empty = F.array().cast("array<double>")
    return F.aggregate(
        values,
        empty,
        lambda acc, x: F.concat(
            acc,
            F.array(F.coalesce(x.cast("double"), F.try_element_at(acc, F.lit(-1)), F.lit(default))),
        ),
    )


def window_mean(window: Column, n: int) -> Column:
    """Mean of an ``n``-value window, summed oldest first."""
    return F.aggregate(window, F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(n))


def window_std(window: Column, n: int, ddof: int = 0) -> Column:
    """Standard deviation of an ``n``-value window; ``ddof=0`` is the population form."""

    def around(mean: Column) -> Column:
        squares = F.aggregate(window, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
        return F.sqrt(squares / F.lit(float(n - ddof)))

    # As a lambda's argument the mean is computed once, not for every value.
    return F.transform(F.array(window_mean(window, n)), around)[0]


def window_features(window: Column, n: int = 7, ddof: int = 0) -> dict[str, Column]:
    """The model features of a filled window, keyed by short name.

    ``lag_i`` is the i-th value from the end (``lag_1`` the newest day); ``mean``
    and ``std`` summarise all ``n`` values. Serving uses the population std
    (``ddof=0``); ``ddof=1`` gives the training table's sample std.
    """
    feats = {f"lag_{i}": F.element_at(window, -i) for i in range(1, n + 1)}
    feats["mean"] = window_mean(window, n)
    feats["std"] = window_std(window, n, ddof)
    return feats


def window_feature_columns(window: Column, prefix: str = "aqi", n: int = 7, ddof: int = 0) -> list[Column]:
    """The features of :func:`window_features` as named columns in model order."""
    feats = window_features(window, n, ddof)
    values = [feats[f"lag_{i}"] for i in range(1, n + 1)] + [feats["mean"], feats["std"]]
    return [v.alias(name) for v, name in zip(values, feature_names(prefix, n))]


def slide_window(window: Column, value: Column, n: int = 7) -> Column:
    """Drop the oldest value and append ``value`` as the newest."""
    return F.concat(F.slice(window, 2, n - 1), F.array(value.cast("double")))


def fixed_forest(lag_1: Column, lag_2: Column, lag_7: Column, mean: Column, std: Column) -> Column:
    """A hand-made three-tree regression forest: the mean of the three leaf values.

    It stands in for a trained model wherever a forecast must be exactly
    checkable; its thresholds sit between whole numbers so that float noise in
    the features cannot change a branch.
    """
    t0 = F.when(lag_1 <= 100.5, F.when(mean <= 60.25, 40.0).otherwise(85.0)).otherwise(
        F.when(lag_1 <= 140.5, 125.0).otherwise(150.0)
    )
    t1 = F.when(mean <= 120.25, F.when(lag_2 <= 70.5, 55.0).otherwise(110.0)).otherwise(140.0)
    t2 = F.when(std <= 20.75, F.when(lag_7 <= 130.5, 70.0).otherwise(135.0)).otherwise(100.0)
    return (t0 + t1 + t2) / F.lit(3.0)


def fixed_forest_on_window(window: Column, n: int = 7, ddof: int = 0) -> Column:
    """The fixed forest applied to the serving features of a window."""
    f = window_features(window, n, ddof)
    return fixed_forest(f["lag_1"], f["lag_2"], f[f"lag_{n}"], f["mean"], f["std"])


def fixed_forest_on_features(prefix: str = "aqi", n: int = 7) -> Column:
    """The fixed forest applied to feature columns named as in :func:`feature_names`."""
    return fixed_forest(
        F.col(f"{prefix}_lag_1"),
        F.col(f"{prefix}_lag_2"),
        F.col(f"{prefix}_lag_{n}"),
        F.col(f"{prefix}_rolling_mean_{n}"),
        F.col(f"{prefix}_rolling_std_{n}"),
    )


def recursive_forecast(
    window: Column,
    horizon: Column,
    score: Callable[[Column], Column] = fixed_forest_on_window,
    n: int = 7,
) -> Column:
    """Array of ``horizon`` predictions, each fed back into the window.

    Step h scores the current window, appends the unrounded prediction as the
    newest value and drops the oldest. The accumulator keeps the seed followed
    by all predictions, so each step scores its last ``n`` values once.
    """
    steps = F.sequence(F.lit(1), horizon.cast("int"))
    grown = F.aggregate(
        steps,
        window,
        lambda acc, _h: F.concat(acc, F.array(score(F.slice(acc, -n, n)).cast("double"))),
    )
    return F.slice(grown, n + 1, F.greatest(horizon.cast("int"), F.lit(1)))
