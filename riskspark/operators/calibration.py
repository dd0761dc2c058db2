"""Isotonic calibration: the rate of positives that each score of a run stands for.

The fit never falls as scores rise, and is the closest such fit to the labels.
It comes from pooling neighbours whose rates are in the wrong order. Scores are
dealt to tasks by range and pooled there first. Groups pooled within a range
stay together in the fit of the whole run, so only these groups have to be
pooled again; their number grows far slower than that of the rows, since rates of
small counts can't rise often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import cut_lineage


def pool(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """For each position, the first one of the group that it is pooled into."""
    groups: list[tuple[int, int, int]] = []  # first position, rows, positives
    for i, (n, hits) in enumerate(zip(rows.tolist(), positives.tolist())):
        first = i
        while groups and groups[-1][2] * n >= hits * groups[-1][1]:
            first, more, more_hits = groups.pop()
            n, hits = n + more, hits + more_hits
        groups.append((first, n, hits))
    starts = np.array([first for first, _, _ in groups], dtype=np.int64)
    return np.repeat(starts, np.diff(np.append(starts, len(rows))))


def _pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ordered scores of one range, each with the smallest score of its group."""
    parts = [batch for batch in batches if len(batch)]
    if parts:
        for _, run in pd.concat(parts).groupby("run_id", sort=False, dropna=False):
            first = pool(run["n_rows"].to_numpy(), run["n_defaulted"].to_numpy())
            yield run.assign(pooled=run["probability"].to_numpy()[first])


def _pool_run(groups: pd.DataFrame) -> pd.DataFrame:
    """The rate of each group of one run, after pooling across ranges."""
    groups = groups.sort_values("pooled")
    first = pool(groups["n"].to_numpy(), groups["hits"].to_numpy())
    sums = groups[["n", "hits"]].groupby(first).transform("sum")
    return pd.DataFrame({"run_id": groups["run_id"], "pooled": groups["pooled"], "calibrated": sums["hits"] / sums["n"]})


def calibrate(counts: DataFrame) -> DataFrame:
    """``counts`` (run_id, probability, n_rows, n_defaulted; one row for each distinct score) with the column calibrated."""
    ordered = counts.repartitionByRange("run_id", "probability").sortWithinPartitions("run_id", "probability")
    pooled = cut_lineage(ordered.mapInPandas(_pool_ranges, "run_id string, probability double, n_rows bigint, n_defaulted bigint, pooled double"))
    groups = pooled.groupBy("run_id", "pooled").agg(F.sum("n_rows").alias("n"), F.sum("n_defaulted").alias("hits"))
    rates = groups.groupBy("run_id").applyInPandas(_pool_run, "run_id string, pooled double, calibrated double")
    return pooled.join(rates, ["run_id", "pooled"]).select("run_id", "probability", "n_rows", "n_defaulted", "calibrated")
