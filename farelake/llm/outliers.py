"""Robust multivariate outlier detection, fitting a minimum covariance determinant (MCD) to all groups at once.

A group's MCD estimate is the mean and covariance of its most concentrated subset of rows, so outliers cannot
distort it. It is approximated with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): compute each
row's Mahalanobis distance, refit on the nearest rows, and repeat until all determinants converge. The first steps
use only the nearest half, since a tight cluster of outliers could otherwise enter the support and stay there.

As in the regularised MCD (Boudt et al., 2020), each estimate is shrunk toward a diagonal target, here built from
the medians and robust scales of a wider *pool* of groups. The target is also the initial estimate. Shrinkage
decreases with group size, so the same method works for groups from one row to billions.

All steps are distributed aggregations. Each sums moments per narrow distance bin (*shell*) and then combines the
nearest bins, so a group's rows are never sorted or moved to a single task, and estimates are never collected to
the driver.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.llm.rows import limit_partitions, get_columns_except
from farelake.operators.joins import lookup_join
from farelake.workspace import materialise_with_metrics

# Features are quantised to this many steps per unit. This bounds the aggregation state of an exact median and
# avoids floating-point error in sums, making them independent of row order.
GRID = 512
SHELLS_PER_E_FOLD = 64
NORMAL_INTERQUARTILE_RANGE = 1.349
INITIAL_SUPPORT_FRACTIONS = (0.5, 0.5)
LOG_DETERMINANT_TOLERANCE = 0.01
GROUPS_PER_TASK = 2_000


@dataclass(frozen=True)
class Feature:
    """A non-null, approximately normal feature and a lower bound (``resolution``) on its standard deviation.

    Without the bound, a feature that is 0 for most rows would give any other value an infinite distance.
    """

    value: Column
    resolution: float


@dataclass(frozen=True)
class OutlierSettings:
    """MCD settings: support fraction, chi-squared quantile for the outlier cutoff, and shrinkage target weight."""

    support: float = 0.75
    quantile: float = 0.999
    target_rows: float = 50.0
    max_steps: int = 20

    def __post_init__(self):
        if not (
            0.5 <= self.support < 1
            and 0 < self.quantile < 1
            and self.target_rows >= 0
            and self.max_steps > 0
        ):
            raise InputError(
                "support must be in [0.5, 1), quantile in (0, 1), target_rows >= 0 and max_steps > 0"
            )


def chi_squared_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the power series of the incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    powers = (shape + k for k in range(int(x) + 100))
    return sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class _McdEstimator:
    """Per-group MCD estimator for *points* with the columns ``pool``, ``member_of`` and ``x0``, ``x1``, ...

    Each group's estimate is one row holding its mean ``m_i``, the Cholesky factor ``l_i_j`` of its covariance, and
    the shrinkage target's ``centre_i`` and ``spread_i``.
    """

    def __init__(self, resolutions: list[float], settings: OutlierSettings):
        self.resolutions = resolutions
        self.settings = settings
        self.axes = range(len(resolutions))
        self.cells = [(i, j) for i in self.axes for j in range(i + 1)]
        self.carried = [
            "log_determinant",
            *(f"{name}_{i}" for name in ("centre", "spread") for i in self.axes),
        ]

    def fit(self, points: DataFrame) -> DataFrame:
        estimates, initial_metrics = materialise_with_metrics(
            self._start(points), groups=F.count("*")
        )
        for support in [
            *INITIAL_SUPPORT_FRACTIONS,
            *[self.settings.support] * self.settings.max_steps,
        ]:
            refitted = self._refit(
                self._inner_moments(self.with_distance(points, estimates), support)
            )
            estimates, step_metrics = materialise_with_metrics(
                limit_partitions(refitted, initial_metrics["groups"], GROUPS_PER_TASK),
                most=F.max(F.abs("change")),
            )
            if (
                support == self.settings.support
                and (step_metrics["most"] or 0) < LOG_DETERMINANT_TOLERANCE
            ):
                break
        return estimates

    def with_distance(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        df = lookup_join(points, estimates, ["member_of"], "left")
        for i in self.axes:
            solved_terms = "".join(f" - l_{i}_{j} * z{j}" for j in range(i))
            df = df.withColumn(
                f"z{i}", F.expr(f"(x{i} - m_{i}{solved_terms}) / l_{i}_{i}")
            )
        return df.withColumn(
            "squared_distance", F.expr(" + ".join(f"z{i} * z{i}" for i in self.axes))
        )

    def _log_determinant(self) -> Column:
        return 2 * F.expr(" + ".join(f"ln(l_{i}_{i})" for i in self.axes))

    def _start(self, points: DataFrame) -> DataFrame:
        quartiles = points.groupBy("pool").agg(
            *(
                F.percentile(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}")
                for i in self.axes
            )
        )
        targets = quartiles.selectExpr(
            "pool",
            *(f"q{i}[1] AS centre_{i}" for i in self.axes),
            *(
                f"(q{i}[2] - q{i}[0]) / {NORMAL_INTERQUARTILE_RANGE}D AS spread_{i}"
                for i in self.axes
            ),
        )
        cholesky_factor = {
            f"l_{i}_{j}": (
                F.hypot(f"spread_{i}", F.lit(self.resolutions[i]))
                if i == j
                else F.lit(0.0)
            )
            for i, j in self.cells
        }
        return (
            lookup_join(
                points.select("pool", "member_of").distinct(), targets, ["pool"]
            )
            .withColumns(
                {f"m_{i}": F.col(f"centre_{i}") for i in self.axes} | cholesky_factor
            )
            .withColumn("log_determinant", self._log_determinant())
            .drop("pool")
        )

    def _inner_moments(self, points: DataFrame, support: float) -> DataFrame:
        """Compute the first and second moments of each group's nearest rows, prorating the boundary bin."""
        terms = {f"e_{i}": f"x{i}" for i in self.axes} | {
            f"e_{i}_{j}": f"x{i} * x{j}" for i, j in self.cells
        }
        passthrough = [F.expr(f"max({name}) AS {name}") for name in self.carried]
        distance_bin = F.floor(F.log1p("squared_distance") * SHELLS_PER_E_FOLD).alias(
            "shell"
        )
        bins = points.groupBy("member_of", distance_bin).agg(
            F.count("*").alias("size"),
            *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()),
            *passthrough,
        )
        group_window = Window.partitionBy("member_of")
        preceding_rows = F.sum("size").over(group_window.orderBy("shell")) - F.col(
            "size"
        )
        remaining_support = F.sum("size").over(group_window) * support - preceding_rows
        # Consistency correction: the central rows of a normal distribution underestimate its variance by this factor.
        consistency = support / chi_squared_cdf(
            chi_squared_quantile(support, len(self.axes)), len(self.axes) + 2
        )
        return (
            bins.withColumn(
                "share", F.least(remaining_support / F.col("size"), F.lit(1.0))
            )
            .filter("share > 0")
            .groupBy("member_of")
            .agg(
                F.expr(
                    f"sum(share * size) / (sum(share * size) + {self.settings.target_rows}D) AS own"
                ),
                F.lit(consistency).alias("consistency"),
                *(
                    F.expr(f"sum(share * {name}) / sum(share * size) AS {name}")
                    for name in terms
                ),
                *passthrough,
            )
        )

    def _residual_covariance(self, i: int, j: int) -> Column:
        """Return entry (i, j) of the shrunk covariance minus the contribution of earlier Cholesky columns."""
        cov_expr = f"own * consistency * (e_{i}_{j} - e_{i} * e_{j})"
        if i == j:
            cov_expr += (
                f" + (1 - own) * spread_{i} * spread_{i} + {self.resolutions[i] ** 2}D"
            )
        return F.expr(cov_expr + "".join(f" - l_{i}_{k} * l_{j}_{k}" for k in range(j)))

    def _refit(self, moments: DataFrame) -> DataFrame:
        for j in self.axes:
            off_diag = {
                f"l_{i}_{j}": self._residual_covariance(i, j) / F.col(f"l_{j}_{j}")
                for i in self.axes[j + 1 :]
            }
            moments = moments.withColumn(
                f"l_{j}_{j}", F.sqrt(self._residual_covariance(j, j))
            ).withColumns(off_diag)
        return moments.select(
            "member_of",
            *(
                F.expr(f"own * e_{i} + (1 - own) * centre_{i} AS m_{i}")
                for i in self.axes
            ),
            *(f"l_{i}_{j}" for i, j in self.cells),
            *self.carried[1:],
            (self._log_determinant() - F.col("log_determinant")).alias("change"),
            self._log_determinant().alias("log_determinant"),
        )


def _key(columns: list[str]) -> Column:
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))


def with_robust_distance(
    df: DataFrame,
    features: list[Feature],
    pool_cols: list[str],
    group_cols: list[str],
    eligible: Column,
    settings: OutlierSettings = OutlierSettings(),
) -> DataFrame:
    """Add each row's Mahalanobis ``distance`` from its group's MCD estimate, and an ``outlier`` flag.

    Rows are grouped by ``pool_cols`` and ``group_cols``, with null treated as a regular key value. Rows that are
    not ``eligible`` are excluded from the fit and get nulls. ``df`` is scanned once per step, so it should be
    narrow and materialised.
    """
    quantised = (F.rint(feature.value * GRID) / GRID for feature in features)
    points = df.select(
        F.struct("*").alias("row"),
        eligible.alias("eligible"),
        _key(pool_cols).alias("pool"),
        _key(pool_cols + group_cols).alias("member_of"),
        *(value.alias(f"x{i}") for i, value in enumerate(quantised)),
    )
    estimator = _McdEstimator([feature.resolution for feature in features], settings)
    estimates = estimator.fit(points.filter("eligible").drop("row"))
    squared_distance = F.when(F.col("eligible"), F.col("squared_distance"))
    return estimator.with_distance(points, estimates).select(
        *(
            F.col("row")[name].alias(name)
            for name in get_columns_except(df, ["distance", "outlier"])
        ),
        F.sqrt(squared_distance).alias("distance"),
        (
            squared_distance > chi_squared_quantile(settings.quantile, len(features))
        ).alias("outlier"),
    )
