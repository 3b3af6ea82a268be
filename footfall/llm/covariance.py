"""Minimum covariance determinant estimates for many cohorts at once, in DataFrame operations.

The estimate is the mean and covariance of the most tightly packed share of a cohort's points, so
the remaining points can't pull it towards themselves. It is found by the concentration steps of
Rousseeuw and Van Driessen (1999), from several starts of which the worse half is given up step by
step. Known noise is added to the covariance, which keeps it invertible when most points agree in a
coordinate.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement, product
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import broadcast_if_small, lookup
from footfall.operators.ranking import top_n_per_key
from footfall.sources.scratch import materialize, materialized

N_STARTS = 8
# Among this few points the steps have little room to move, so every subset is a start.
MAX_EXHAUSTIVE_POINTS = 12

# A start is settled when a step lowers its log determinant by less than this.
_LEAST_GAIN = 0.001
_MEDIAN_STEPS_PER_NOISE = 4
_DISTANCE_BINS_PER_SQRT_N = 0.5
_SEARCH_KEYS = ("cohort", "start")


@materialized
def robust_estimates(
    points: DataFrame,
    noise: Sequence[float],
    support: float = 0.6,
    starts: int = N_STARTS,
) -> DataFrame:
    """The ``estimate`` of the array ``point`` in each 64-bit ``cohort``, and its ``n`` points.

    An estimate holds the ``centre`` and the ``precision``, the inverse covariance row by row, of
    the ``support`` share of the points. It is scaled to be unbiased for normal data.
    ``noise`` is a positive standard deviation for each coordinate. ``points`` is read twice a step.
    """
    if not 0.5 <= support < 1:
        raise ValueError(
            "The support must be at least half of the points, and not all of them."
        )
    searches = materialize(_initial_estimates(points, noise, starts))
    small = (
        searches.where(F.col("n") <= MAX_EXHAUSTIVE_POINTS).select("cohort").distinct()
    )
    if not small.isEmpty():
        subsets = _subset_estimates(
            lookup(points, small, ["cohort"], "left_semi"), noise, support
        )
        searches = searches.where(F.col("n") > MAX_EXHAUSTIVE_POINTS).unionByName(
            _select_best_searches(subsets, 1)
        )
        searches = materialize(searches)

    while n_open := searches.where("is_open").count():
        stepped = _concentration_step(
            points, searches.where("is_open"), n_open, noise, support
        )
        searches = searches.where(~F.col("is_open")).unionByName(stepped)
        searches = materialize(_select_best_searches(searches, starts))
        starts = max(starts // 2, 1)
    return _select_best_searches(searches, 1).select("cohort", "n", "estimate")


def shrink_estimate(estimate: Column, parent: Column, weight: Column) -> Column:
    """The centre and precision that lie ``weight`` of the way from ``parent`` to ``estimate``.

    Were covariances mixed instead, one outlier in a cohort of two could widen its own yardstick.
    """

    def between(name: str) -> Column:
        return F.zip_with(
            estimate[name], parent[name], lambda a, b: b + weight * (a - b)
        )

    return F.struct(*(between(name).alias(name) for name in ("centre", "precision")))


def with_distance(
    points: DataFrame,
    estimates: DataFrame,
    n_estimates: int,
    dimensions: int,
    how: str = "inner",
) -> DataFrame:
    """Join each ``point`` to its cohort's counted estimates, for its ``squared_distance``.

    Both sides are taken apart into plain numbers first. Reading them from arrays would make the
    generated code too long for the JVM to compile.
    """
    axes = range(dimensions)
    pairs = list(combinations_with_replacement(axes, 2))
    numbers = {f"c_{i}": f"estimate.centre[{i}]" for i in axes}
    numbers |= {
        f"p_{i}_{j}": f"estimate.precision[{i * dimensions + j}] * {1 + (i != j)}"
        for i, j in pairs
    }
    flat = estimates.withColumns(
        {name: F.expr(value) for name, value in numbers.items()}
    )
    flat = broadcast_if_small(
        flat.drop("estimate"), n_estimates, 8 * (dimensions + 2) ** 2
    )
    points = points.withColumns({f"x_{i}": F.col("point")[i] for i in axes})

    rows = (" + ".join(f"p_{i}_{j} * (x_{j} - c_{j})" for j in axes[i:]) for i in axes)
    total = " + ".join(f"(x_{i} - c_{i}) * ({row})" for i, row in enumerate(rows))
    # Coming out of a generator, the distance is computed once for all its uses.
    distance = F.explode(F.array(F.abs(F.expr(total))))
    joined = lookup(points, flat, ["cohort"], how)
    return joined.withColumn("squared_distance", distance).drop(*numbers)


def _initial_estimates(
    points: DataFrame, noise: Sequence[float], n_starts: int
) -> DataFrame:
    """Balls around the medians and around points drawn by their hashes.

    The medians are taken on a grid much finer than the noise, which bounds their memory.
    """
    steps = [deviation / _MEDIAN_STEPS_PER_NOISE for deviation in noise]
    medians = [
        F.median(F.rint(F.col("point")[i] / step)) * step
        for i, step in enumerate(steps)
    ]
    drawn = [
        F.min_by("point", F.xxhash64(F.lit(n), "point")) for n in range(1, n_starts)
    ]
    ball = _build_estimate(F.col("centre"), [F.lit(0.0)] * len(noise) ** 2, noise)
    return (
        points.groupBy("cohort")
        .agg(
            F.count("*").alias("n"), F.array(F.array(*medians), *drawn).alias("centres")
        )
        .select(
            "cohort",
            "n",
            F.posexplode(F.array_distinct("centres")).alias("start", "centre"),
        )
        .withColumn("estimate", ball.withField("log_determinant", F.lit(float("inf"))))
        .select(*_SEARCH_KEYS, "n", "estimate", F.lit(True).alias("is_open"))
    )


def _subset_estimates(
    points: DataFrame, noise: Sequence[float], support: float
) -> DataFrame:
    """The estimate of every subset of the right size; the bits of ``start`` say which it is."""
    masks = F.sequence(F.lit(0), F.pow(F.lit(2), "n").cast("int") - 1)
    means = (
        points.groupBy("cohort")
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list("point")).alias("points"),
        )
        .withColumn("start", F.explode(masks))
        .where(F.bit_count("start") == _support_size(support))
        .select(*_SEARCH_KEYS, "n", F.posexplode("points").alias("place", "point"))
        .where(F.bit_get("start", "place") == 1)
        .withColumns({f"x_{i}": F.col("point")[i] for i in range(len(noise))})
        .groupBy(*_SEARCH_KEYS, "n")
        .agg(
            *(F.avg(value).alias(name) for name, value in _moments(len(noise)).items())
        )
    )
    estimate = _estimate_from_moments(noise, support).alias("estimate")
    return means.select(*_SEARCH_KEYS, "n", estimate, F.lit(False).alias("is_open"))


def _select_best_searches(searches: DataFrame, n: int) -> DataFrame:
    order = [F.col("estimate.log_determinant"), F.col("start")]
    return top_n_per_key(searches, "cohort", order, n, "rank").drop("rank")


def _support_size(support: float) -> Column:
    """So many of ``n`` points are the support, whichever way the product was rounded."""
    return F.ceil(F.round(F.col("n") * support, 6))


def _concentration_step(
    points: DataFrame,
    searches: DataFrame,
    n_searches: int,
    noise: Sequence[float],
    support: float,
) -> DataFrame:
    """Refit each search to exactly the points that lie nearest to its estimate.

    No task sorts a cohort. A first pass counts points in shells of distance, about as many as the
    root of their number, to find the one that holds the last needed point. A second adds up all
    shells inside it, and ranks only its own points. Those tied for the last place share it.
    """
    moments = _moments(len(noise))
    distance = F.col("squared_distance")
    shell = F.floor(F.log1p(distance) * F.sqrt("n") * _DISTANCE_BINS_PER_SQRT_N)
    measured = partial(
        with_distance, points, n_estimates=n_searches, dimensions=len(noise)
    )

    def still_needed(order: str) -> Column:
        so_far = F.sum("count").over(Window.partitionBy(*_SEARCH_KEYS).orderBy(order))
        return _support_size(support) - so_far + F.col("count")

    borders = (
        measured(searches)
        .groupBy(*_SEARCH_KEYS, "n", shell.alias("border"))
        .count()
        .withColumn("needed", still_needed("border"))
        .where(F.col("needed").between(1, F.col("count")))
        .select(*_SEARCH_KEYS, "border")
    )
    bordered = searches.join(borders, list(_SEARCH_KEYS))
    weight = F.least(still_needed("rank") / F.col("count"), F.lit(1.0)) / _support_size(
        support
    )
    means = (
        measured(bordered.withColumn("before", F.col("estimate.log_determinant")))
        .where(shell <= F.col("border"))
        .groupBy(
            *_SEARCH_KEYS,
            "n",
            "before",
            F.when(shell == F.col("border"), distance).alias("rank"),
        )
        .agg(
            F.count("*").alias("count"),
            *(F.sum(v).alias(name) for name, v in moments.items()),
        )
        .withColumn("weight", weight)
        .where(F.col("weight") > 0)
        .groupBy(*_SEARCH_KEYS, "n", "before")
        .agg(*(F.sum(F.col("weight") * F.col(name)).alias(name) for name in moments))
    )
    gain = F.col("before") - F.col("estimate.log_determinant")
    return means.withColumn("estimate", _estimate_from_moments(noise, support)).select(
        *_SEARCH_KEYS, "n", "estimate", (gain > _LEAST_GAIN).alias("is_open")
    )


def _moments(dimensions: int) -> dict[str, Column]:
    pairs = combinations_with_replacement(range(dimensions), 2)
    firsts = {f"m_{i}": F.col(f"x_{i}") for i in range(dimensions)}
    return firsts | {f"m_{i}_{j}": F.expr(f"x_{i} * x_{j}") for i, j in pairs}


def _estimate_from_moments(noise: Sequence[float], support: float) -> Column:
    axes = range(len(noise))
    scale = consistency_factor(len(noise), support)
    covariance = [
        F.expr(f"(m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j}) * {scale}D")
        for i, j in product(axes, axes)
    ]
    return _build_estimate(F.array(*(f"m_{i}" for i in axes)), covariance, noise)


def _build_estimate(
    centre: Column, covariance: Sequence[Column], noise: Sequence[float]
) -> Column:
    """Add the noise and invert by Gauss-Jordan elimination; the pivots give the determinant."""
    size = len(noise)
    cells = product(range(size), repeat=2)
    noisy = [
        value + (i == j) * noise[i] ** 2 for (i, j), value in zip(cells, covariance)
    ]

    def state(matrix: Column, log_determinant: Column) -> Column:
        return F.struct(
            centre.alias("centre"),
            matrix.alias("precision"),
            log_determinant.alias("log_determinant"),
        )

    def eliminate(so_far: Column, k: Column) -> Column:
        matrix = so_far["precision"]
        pivot = matrix[k * size + k]

        def entry(value: Column, place: Column) -> Column:
            i, j = (place / size).cast("int"), place % size
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(value - matrix[i * size + k] * matrix[k * size + j] / pivot)
            )

        return state(
            F.transform(matrix, entry), so_far["log_determinant"] + F.log(pivot)
        )

    return F.aggregate(
        F.lit(list(range(size))), state(F.array(*noisy), F.lit(0.0)), eliminate
    )


def consistency_factor(dimensions: int, support: float) -> float:
    """How much wider a normal distribution is than the innermost ``support`` share of it."""
    low, high = 0.0, 4.0 * dimensions + 50
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, dimensions) < support
            else (low, middle)
        )
    return support / _chi_squared_cdf(high, dimensions + 2)


def _chi_squared_cdf(x: float, degrees: int) -> float:
    """The distribution function, by the power series of the incomplete gamma function."""
    powers = (degrees / 2 + n for n in range(int(x) + 50))
    return sum(exp(power * log(x / 2) - x / 2 - lgamma(power + 1)) for power in powers)
