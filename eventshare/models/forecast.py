"""Out-of-sample forecasts of the latest slices, using only data available before they began."""

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.functions.dates import delivery_day
from eventshare.models.levels import estimate_country_levels, with_reliability
from eventshare.operators.periods import expand_slices
from eventshare.operators.prevalence import count_by_day, pool, slice_means
from eventshare.runtime import checkpoint
from eventshare.settings import Calendar

# Candidate damping factors for the backtest's grid search.
_DAMPING_GRID = [step / 20 for step in range(21)]

# Shrinks a deviation towards 0 when its slices have low reliability.
_PRIOR_WEIGHT = 0.5


class _RelativeDeviations:
    """Relative deviations of slice means from long-run levels, pooled across all countries."""

    def __init__(self, cells: DataFrame, calendar: Calendar, horizon: int) -> None:
        sums = cells.groupBy("slice_start").agg(
            F.expr("sum(reliability * mean_prevalence)"),
            F.expr("sum(reliability * level)"),
        )
        self._slices = {
            start: (observed, expected)
            for start, observed, expected in sorted(sums.collect())
        }
        self._block = timedelta(calendar.block_every_days)
        self.leads = [timedelta(step * calendar.slice_days) for step in range(horizon)]
        self._lately = timedelta(horizon * calendar.slice_days)

    def signals(self, origin: date, start: date) -> tuple[float, float]:
        """Return the deviations just before ``origin`` and one block before ``start``."""
        recent_starts = (s for s in self._slices if origin - self._lately <= s < origin)
        return self._over(recent_starts), self._over(
            s for s in self._slices if start - s == self._block
        )

    def backtest(self) -> tuple[float, float]:
        """Return the damping factors for both signals that minimise the weighted squared error.

        Each historical slice is forecast from every origin whose horizon covers it. The targets
        are not shrunk towards 0, since that would bias the damping factors downwards.
        """
        cases = [(start - lead, start) for start in self._slices for lead in self.leads]
        signals = np.array([self.signals(*case) for case in cases]).reshape(-1, 2)
        observed, weights = (
            np.array([self._slices[start] for _, start in cases]).reshape(-1, 2).T
        )
        targets = (
            np.divide(observed, weights, out=np.ones(len(cases)), where=weights > 0) - 1
        )
        grid = product(_DAMPING_GRID, repeat=2)
        return min(
            grid, key=lambda pair: round(weights @ (signals @ pair - targets) ** 2, 12)
        )

    def _over(self, slice_starts: Iterable[date]) -> float:
        observed, expected = np.sum(
            [(0, 0), *(self._slices[s] for s in slice_starts)], axis=0
        )
        return (observed + _PRIOR_WEIGHT) / (expected + _PRIOR_WEIGHT) - 1


def _predict(
    history: DataFrame, calendar: Calendar, origin: date, horizon: int, min_slices: int
) -> DataFrame:
    levels = checkpoint(estimate_country_levels(history))
    deviations = _RelativeDeviations(
        with_reliability(history).join(levels, "country"), calendar, horizon
    )
    damping_factors = deviations.backtest()
    multipliers = [
        float(1 + np.dot(damping_factors, deviations.signals(origin, origin + lead)))
        for lead in reversed(deviations.leads)
    ]
    forecast = F.col("level") * F.lit(multipliers)[F.col("slice_index").cast("int")]
    return (
        expand_slices(levels.filter(F.col("slices") >= min_slices), calendar)
        .filter(f"block_index = 0 AND slice_index < {horizon:d}")
        .withColumn("forecast", F.greatest(F.lit(0.0), F.least(F.lit(1.0), forecast)))
        .select("country", "slice_start", "forecast")
    )


def forecast_slices(
    rows: DataFrame, calendar: Calendar, horizon: int, min_slices: int
) -> DataFrame:
    """Return each country's ``forecast`` and ``actual`` for the latest ``horizon`` slices.

    A forecast is the country's long-run level, adjusted by two signals pooled across countries:
    the recent deviation and the deviation in the same slice one block earlier. A backtest selects
    the damping factor for each. To avoid data leakage, training uses only rows that were both
    dated and delivered before the first forecast slice.
    """
    if not 1 <= horizon <= calendar.slices_per_block:
        raise ValueError(
            "horizon must lie between 1 and the number of slices in a block"
        )
    origin = calendar.anchor_day - timedelta(horizon * calendar.slice_days - 1)
    daily = checkpoint(
        count_by_day(rows, "country", (delivery_day() < origin).alias("was_known"))
    )
    history = slice_means(
        daily.filter("was_known").filter(F.col("event_day") < origin), calendar
    )
    actuals = slice_means(pool(daily, "event_day", "country"), calendar)
    return (
        _predict(history, calendar, origin, horizon, min_slices)
        .join(actuals, ["country", "slice_start"], "left")
        .selectExpr("country", "slice_start", "mean_prevalence AS actual", "forecast")
    )
