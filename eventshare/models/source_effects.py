"""Prevalence per slice, adjusted for the reporting bias of each source host."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.operators.periods import assign_slices
from eventshare.operators.prevalence import pool
from eventshare.runtime import checkpoint, create_local_dataframe
from eventshare.settings import Calendar


def _sum_host_outer_products(
    cells: DataFrame, n_slices: int, penalty: float
) -> np.ndarray:
    """Sum the scaled outer product ``n [n, m] / (total + penalty)`` over all hosts.

    ``n`` is a host's vector of event counts per slice, ``total`` is its sum and ``m`` is the host's
    meeting count across all slices.
    """
    n_cols = n_slices + 1

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.zeros((len(batch), n_slices))
            for i, (slice_indices, events) in enumerate(
                zip(batch["places"], batch["events"])
            ):
                counts[i, slice_indices] = events
            scaled = counts / (counts.sum(axis=1, keepdims=True) + penalty)
            terms = scaled.T @ np.column_stack([counts, batch["meetings"]])
            yield pd.DataFrame(
                {"entry": np.arange(n_slices * n_cols), "term": terms.ravel()}
            )

    sums = (
        cells.groupBy("host")
        .agg(
            F.expr("collect_list(struct(place, events)) AS cells"),
            F.expr("sum(meetings) AS meetings"),
        )
        .selectExpr("cells.place AS places", "cells.events AS events", "meetings")
        .mapInPandas(compute_partial_sums, "entry bigint, term double")
        .groupBy("entry")
        .sum("term")
    )
    terms = np.zeros(n_slices * n_cols)
    for flat_index, term in sums.collect():
        terms[flat_index] = term
    return terms.reshape(n_slices, n_cols)


def adjusted_prevalence(
    daily_by_host: DataFrame, calendar: Calendar, penalty: float
) -> DataFrame:
    """Fit ``meeting = level + host effect`` and return each slice's raw prevalence and level.

    Levels and effects minimise the squared error plus ``penalty`` times the squared effects (a
    ridge penalty). Given the levels, each effect has a closed form. Substituting it leaves one
    linear equation per slice, whose coefficients are sums over hosts, so one pass solves the model
    exactly for any number of hosts.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    spark = daily_by_host.sparkSession
    cells = checkpoint(
        pool(assign_slices(daily_by_host, calendar), "slice_start", "host")
    )
    totals = sorted(pool(cells, "slice_start").collect())
    slice_indices = create_local_dataframe(
        spark,
        [(row.slice_start, i) for i, row in enumerate(totals)],
        "slice_start date, place int",
    )
    terms = _sum_host_outer_products(
        cells.join(slice_indices, "slice_start"), len(totals), penalty
    )
    levels = np.linalg.solve(
        np.diag([row.events for row in totals]) - terms[:, :-1],
        np.array([row.meetings for row in totals]) - terms[:, -1],
    )
    return create_local_dataframe(
        spark,
        [
            (row.slice_start, row.events, row.meetings / row.events, level)
            for row, level in zip(totals, levels)
        ],
        "slice_start date, events bigint, raw_prevalence double, adjusted_prevalence double",
    )
