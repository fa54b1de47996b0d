"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the half of a group's points with the smallest covariance
determinant, so it tolerates up to 50% outliers. As in FAST-MCD (Rousseeuw and Van Driessen, 1999),
it is computed with concentration steps (C-steps): keep the half nearest to the current estimate,
then refit.

Groups are partitioned into blocks. Each block runs C-steps from several initial estimates, and the
best block's result initialises the C-steps over the whole group. In those steps, blocks emit only
their points' moments, aggregated into narrow distance bands, from which the nearest half is
assembled. A final reweighting pass refits on all inliers, which recovers most of the statistical
efficiency of the classical estimate.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import enable_skew_join
from tillcast.llm import arrays
from tillcast.llm.tasks import Columns, map_chunks, map_groups
from tillcast.llm.workspace import Workspace

_SUPPORT, _REFIT_SHARE = 0.5, 0.975
_RANDOM_STARTS = 8
_FIRST_STEPS = 2
_MAX_STEPS = 30
_MIN_GAIN = 0.01
_BANDS_PER_DOUBLING = 16
_DISTANCE_RANGE = (2.0**-8, 2.0**12)
_MODEL_SCHEMA = (
    "group string, log_det double, centre array<double>, whitening array<array<double>>"
)


def chi_square_cdf(value: float, freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = freedom / 2, value / 2
    term = total = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    while term > 1e-17 * total or shape < half_value:
        shape += 1
        term *= half_value / shape
        total += term
    return total


@cache
def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 10.0 * freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, freedom) < share else (low, middle)
        )
    return high


def squared_mahalanobis_distance(
    point: Column, centre: Column, whitening: Column
) -> Column:
    """Return the squared Mahalanobis distance from a :func:`fit_robust_covariance` estimate."""

    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    centred = F.zip_with(point, centre, lambda a, b: a - b)
    return F.aggregate(
        whitening, F.lit(0.0), lambda acc, row: acc + dot(row, centred) ** 2
    )


def fit_robust_covariance(
    points: DataFrame,
    std_floors: Sequence[float],
    workspace: Workspace,
    block_rows: int = 2048,
) -> DataFrame:
    """Fit a ``centre`` and ``whitening`` matrix to the ``point`` arrays of each ``group``.

    The squares of ``std_floors`` are added to the variances. This keeps the covariance non-singular
    when most points share a value in some dimension, and sets the scale below which differences in
    that dimension are negligible.
    """
    ridge = np.diag(np.square(std_floors))
    block_counts = points.groupBy("group").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    salted_points = points.join(enable_skew_join(block_counts), "group").withColumn(
        "block", F.pmod(F.xxhash64(*points.columns), "blocks")
    )

    def fit_block(block: pa.Table) -> Iterator[Columns]:
        rows = (
            block["point"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        )
        rows = rows[np.lexsort(rows.T)]
        yield _fit_initial_estimate(rows, ridge).row(block["group"][0].as_py()) | {
            "points": [rows.tobytes()]
        }

    blocks = workspace.stage(
        map_groups(
            salted_points,
            ["group", "block"],
            fit_block,
            f"points binary, {_MODEL_SCHEMA}",
        )
    )
    best_model = F.min(F.struct("log_det", "centre", "whitening")).alias("best")
    models = blocks.groupBy("group").agg(best_model).select("group", "best.*")
    for _ in range(_MAX_STEPS):
        previous = models.select("group", F.col("log_det").alias("before"))
        models = workspace.stage(
            _refit(blocks, models, _nearest_half_weights, _SUPPORT, ridge)
        )
        if (
            not models.join(previous, "group")
            .filter(f"before - log_det > {_MIN_GAIN}")
            .count()
        ):
            break
    max_inlier_band = _distance_band(chi_square_quantile(_REFIT_SHARE, len(std_floors)))

    def get_inlier_weights(bands: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.maximum(
            bands <= max_inlier_band, _nearest_half_weights(bands, counts)
        )

    return workspace.stage(
        _refit(blocks, models, get_inlier_weights, _REFIT_SHARE, ridge)
    )


@dataclass(frozen=True)
class _Estimate:
    log_det: float
    centre: np.ndarray
    whitening: np.ndarray

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, share: float, ridge: np.ndarray
    ) -> "_Estimate":
        """Fit to the central ``share`` of the points, correcting for the trimmed tails."""
        freedom = len(ridge)
        means = moments / moments[0, 0]
        centre = means[0, 1:]
        consistency_factor = share / chi_square_cdf(
            chi_square_quantile(share, freedom), freedom + 2
        )
        chol = np.linalg.cholesky(
            consistency_factor * (means[1:, 1:] - np.outer(centre, centre)) + ridge
        )
        return cls(2 * np.log(np.diag(chol)).sum(), centre, np.linalg.inv(chol))

    @classmethod
    def from_points(cls, rows: np.ndarray, ridge: np.ndarray) -> "_Estimate":
        augmented = _add_intercept(rows)
        return cls.from_moments(augmented.T @ augmented, _SUPPORT, ridge)

    def distances(self, rows: np.ndarray) -> np.ndarray:
        return np.square((rows - self.centre) @ self.whitening.T).sum(axis=1)

    def concentrated(
        self, rows: np.ndarray, ridge: np.ndarray, max_steps: int
    ) -> "_Estimate":
        estimate = self
        support_size = math.ceil(_SUPPORT * len(rows))
        for _ in range(max_steps):
            nearest = np.argpartition(estimate.distances(rows), support_size - 1)[
                :support_size
            ]
            previous = estimate
            estimate = _Estimate.from_points(rows[nearest], ridge)
            if abs(previous.log_det - estimate.log_det) < _MIN_GAIN / 10:
                break
        return estimate

    def row(self, group: str) -> Columns:
        values = group, self.log_det, self.centre, self.whitening.tolist()
        return {name: [value] for name, value in zip(("group", *vars(self)), values)}


def _fit_initial_estimate(rows: np.ndarray, ridge: np.ndarray) -> _Estimate:
    rng = np.random.default_rng(0)
    subsets = [rows, *(rng.choice(rows, len(ridge) + 1) for _ in range(_RANDOM_STARTS))]
    candidates = [
        _Estimate.from_points(subset, ridge).concentrated(rows, ridge, _FIRST_STEPS)
        for subset in subsets
    ]
    return min(candidates, key=lambda estimate: estimate.log_det).concentrated(
        rows, ridge, _MAX_STEPS
    )


def _refit(
    blocks: DataFrame,
    models: DataFrame,
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    share: float,
    ridge: np.ndarray,
) -> DataFrame:
    """Refit each group on all its points, weighted by distance band under its current model."""
    matrix_size = len(ridge) + 1
    upper = np.triu_indices(matrix_size)

    def compute_band_moments(chunks) -> Iterator[Columns]:
        for block in (row for chunk in chunks for row in chunk.to_pylist()):
            rows = np.frombuffer(block["points"]).reshape(-1, len(ridge))
            model = _Estimate(
                0.0, np.array(block["centre"]), np.array(block["whitening"])
            )
            bands = _distance_band(model.distances(rows))
            order = np.argsort(bands, kind="stable")
            augmented = _add_intercept(rows[order])
            band_starts = arrays.find_run_offsets(bands[order])[:-1]
            moments = np.add.reduceat(
                augmented[:, upper[0]] * augmented[:, upper[1]], band_starts
            )
            groups = [block["group"]] * len(band_starts)
            yield {
                "group": groups,
                "band": bands[order][band_starts],
                "moments": list(moments),
            }

    def fit_group(bands: pa.Table) -> Iterator[Columns]:
        bands = bands.sort_by("band")
        sums = np.array(bands["moments"].to_pylist())
        moments = np.zeros((matrix_size, matrix_size))
        moments[upper] = moments.T[upper] = (
            weight_fn(bands["band"].to_numpy(), sums[:, 0]) @ sums
        )
        yield _Estimate.from_moments(moments, share, ridge).row(
            bands["group"][0].as_py()
        )

    blocks_with_models = blocks.select("points", "group").join(
        enable_skew_join(models), "group"
    )
    partial_moments = map_chunks(
        blocks_with_models.select("points", "group", "centre", "whitening"),
        compute_band_moments,
        "group string, band int, moments array<double>",
    )
    totals = F.array(
        *(F.sum(F.col("moments")[index]) for index in range(len(upper[0])))
    )
    band_moments = partial_moments.groupBy("group", "band").agg(totals.alias("moments"))
    return map_groups(band_moments, ["group"], fit_group, _MODEL_SCHEMA)


def _nearest_half_weights(_bands: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return band weights selecting the nearest half of the points, prorating the cutoff band."""
    remaining = _SUPPORT * counts.sum() - (np.cumsum(counts) - counts)
    return np.clip(remaining / counts, 0, 1)


def _distance_band(distances):
    return np.floor(
        _BANDS_PER_DOUBLING * np.log2(np.clip(distances, *_DISTANCE_RANGE))
    ).astype(int)


def _add_intercept(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows])
