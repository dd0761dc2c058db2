"""Behavioural segments from recency, frequency and monetary value.

Scaling bounds, the riskiest segment and similar table-wide values are
scalar subqueries: the optimizer merges them and reuses the shuffle of the
customer table, so nothing is computed twice and no value is collected. The
only values the driver sees are k-means centres (k x 3 numbers per start).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.operators.blocks import Arrays, read_block, sum_over_blocks, to_blocks

RFM = ["Monetary", "Frequency", "Recency"]
SCALED = [f"{c}_scaled" for c in RFM]

# Fixed segment centres (Monetary, Frequency, Recency), all scaled to [0, 1],
# used where a job needs segments without fitting k-means.
DEFAULT_CENTRES = ((0.00, 0.00, 0.05), (0.00, 0.00, 0.60), (0.40, 0.40, 0.10))


def scale_rfm(customers: DataFrame) -> DataFrame:
    """Adds ``<column>_scaled`` = (x - lo) / (hi - lo) over all customers, 0 when hi equals lo."""
    bounds = customers.agg(*[agg(c).alias(f"{name}_{c}") for c in RFM
                             for name, agg in (("lo", F.min), ("hi", F.max))])
    return customers.select("*", *[
        _scaled(c, bounds.select(f"lo_{c}").scalar(), bounds.select(f"hi_{c}").scalar()) for c in RFM])


def _scaled(name: str, lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(name).cast("double") - lo) / (hi - lo)).alias(f"{name}_scaled")


def scale_rfm_within(customers: DataFrame, period: str) -> DataFrame:
    """Like ``scale_rfm``, but among the customers of each calendar period."""
    bounds = customers.groupBy(period).agg(*[agg(c).alias(f"{name}_{c}") for c in RFM
                                             for name, agg in (("lo", F.min), ("hi", F.max))])
    # One row for each calendar period, whatever the number of customers.
    return customers.join(F.broadcast(bounds), period).select(
        *customers.columns, *[_scaled(c, F.col(f"lo_{c}"), F.col(f"hi_{c}")) for c in RFM])


def rfm_scaled(rfm: DataFrame) -> DataFrame:
    return scale_rfm(rfm).select("CustomerId", *SCALED)


def _nearest(centres: Sequence[Sequence[float]], tie: float) -> tuple[Column, Column]:
    """The nearest centre's number and its squared distance; distances within ``tie`` go to the lower number."""
    distances = [sum(((F.col(s) - F.lit(float(v))) ** 2 for s, v in zip(SCALED, centre)), F.lit(0.0)) for centre in centres]
    least = F.array_min(F.array(*distances))
    return F.coalesce(*[F.when(d - least <= tie, F.lit(i)) for i, d in enumerate(distances)]), least


def assign_segments(scaled: DataFrame, centres: Sequence[Sequence[float]] = DEFAULT_CENTRES, tie: float = 0.0) -> DataFrame:
    """Adds Cluster, the number of the nearest centre, and distance_sq, the squared distance to it."""
    number, distance = _nearest(centres, tie)
    return scaled.select("*", number.alias("Cluster"), distance.alias("distance_sq"))


def cluster_profile(members: DataFrame) -> DataFrame:
    """Per cluster with members: its size and the plain means of unscaled Monetary, Frequency and Recency."""
    return members.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("n_customers"),
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in RFM])


def cluster_risk_score(profile: DataFrame) -> DataFrame:
    """RiskScore = -Monetary_mean - Frequency_mean + Recency_mean, from unscaled means."""
    return profile.select("Cluster", (-F.col("Monetary_mean") - F.col("Frequency_mean")
                                      + F.col("Recency_mean")).alias("RiskScore"))


def riskiest_cluster(risk: DataFrame) -> DataFrame:
    """The one cluster with the greatest RiskScore; the lowest number wins ties."""
    return risk.orderBy(F.desc("RiskScore"), F.asc("Cluster")).limit(1)


def flag_riskiest(members: DataFrame) -> DataFrame:
    """Adds is_high_risk: 1 for members of the riskiest cluster, else 0."""
    riskiest = riskiest_cluster(cluster_risk_score(cluster_profile(members))).select("Cluster").scalar()
    return members.select("*", (F.col("Cluster") == riskiest).cast("int").alias("is_high_risk"))


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _points(block: Arrays) -> np.ndarray:
    return np.stack([block[c] for c in SCALED], axis=1)


def _draw_centres(blocks: DataFrame, chosen: list[np.ndarray], seed: int) -> list[np.ndarray]:
    """Each start's centres and one more point, drawn in proportion to the squared distance from those it has.

    Every point draws a waiting time that is shorter the further away it is; the
    first of all is chosen. A start whose centres cover all points keeps them.
    """
    step = len(chosen[0])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, found = read_block(batch, i), []
                points = _points(block)
                for start, centres in enumerate(chosen):
                    far = _squared_distances(points, centres).min(axis=1) if step else np.ones(len(points))
                    waits = np.random.default_rng([seed, start, step, block["block"]]).exponential(size=len(points))
                    times = np.divide(waits, far, out=np.full(len(points), np.inf), where=far > 0)
                    at = int(times.argmin())
                    if np.isfinite(times[at]):
                        found.append({"start": start, "time": float(times[at]), "point": points[at].tolist()})
                yield pa.RecordBatch.from_pylist(found, pa.schema([("start", pa.int32()), ("time", pa.float64()), ("point", pa.list_(pa.float64()))]))

    drawn = {r.start: r.point for r in blocks.mapInArrow(first, "start int, time double, point array<double>")
             .groupBy("start").agg(F.min_by("point", "time").alias("point")).collect()}
    return [np.vstack([centres, drawn[i]]) if i in drawn else centres for i, centres in enumerate(chosen)]


def _members(block: Arrays, chosen: list[np.ndarray]) -> np.ndarray:
    """For each start and centre: its members, the sum of their points, and their squared distances to it."""
    points, found = _points(block), []
    for centres in chosen:
        distances = _squared_distances(points, centres)
        nearest, k = distances.argmin(axis=1), len(centres)
        found += [np.bincount(nearest, minlength=k), *(np.bincount(nearest, x, k) for x in points.T), np.bincount(nearest, distances.min(axis=1), k)]
    return np.concatenate(found).astype(float)


def fit_kmeans_centres(scaled: DataFrame, k: int = 3, starts: int = 10, seed: int = 42, max_iter: int = 300,
                       tol: float = 1e-9) -> list[tuple[float, ...]]:
    """Centres of the best of ``starts`` k-means++ runs (lowest total squared distance).

    All starts share their passes over the points: each pass assigns every point
    to the centres of all starts that still move, and adds up their members.
    Centres come back distinct and sorted by (Monetary, Frequency, Recency),
    which numbers the clusters. Fewer than k centres are returned when there are
    fewer distinct points.
    """
    blocks = to_blocks(scaled.select(*SCALED)).persist()
    try:
        chosen = [np.zeros((0, len(SCALED)))] * starts
        for _ in range(k):
            chosen = _draw_centres(blocks, chosen, seed)
        costs, moving = [np.inf] * starts, [i for i in range(starts) if len(chosen[i])]
        for _ in range(max_iter):
            if not moving:
                break
            running = [chosen[i] for i in moving]
            sums, at, still = sum_over_blocks(blocks, lambda block: _members(block, running)), 0, []
            for i in moving:
                own = sums[at:at + (len(SCALED) + 2) * len(chosen[i])].reshape(len(SCALED) + 2, -1)
                at, costs[i] = at + own.size, own[-1].sum()
                means = np.where(own[0] > 0, own[1:-1] / np.maximum(own[0], 1), chosen[i].T).T
                if np.abs(means - chosen[i]).max() > tol:
                    still.append(i)
                chosen[i] = means
            moving = still
    finally:
        blocks.unpersist()
    best = min(range(starts), key=lambda i: costs[i])
    return sorted(set(map(tuple, chosen[best].tolist())))


def kmeans_segments(scaled: DataFrame, k: int = 3, starts: int = 10, seed: int = 42, **fit_args) -> DataFrame:
    """Adds Cluster and the coordinates of its centre, from the best of several k-means starts."""
    centres = fit_kmeans_centres(scaled, k=k, starts=starts, seed=seed, **fit_args)
    assigned = assign_segments(scaled, centres)
    coords = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    return assigned.select(
        *scaled.columns, "Cluster",
        *[F.element_at(F.element_at(coords, F.col("Cluster") + 1), j + 1).alias(name)
          for j, name in enumerate(["centre_monetary", "centre_frequency", "centre_recency"])])
