"""GMRES solver for the linear system of a random walk over a table of weighted links.

The solution is a linear combination of a growing Krylov basis. Each new vector is the image of the
previous one under the propagation operator, orthogonalized against the basis (Saad and Schultz,
1986). The vectors stay in a DataFrame, and only their inner products are collected to the driver.
The number of iterations depends on the graph's structure, not on how long a walk may cycle in it.

The basis size is capped. A problem that does not converge within the cap is retried with the
graph's long chains contracted, restarting from its residual whenever the basis is full.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.chains import solve_contracted
from footfall.operators.joins import lookup
from footfall.runtime import shuffle_partitions
from footfall.sources.literals import create_literal_df
from footfall.sources.scratch import IterationCheckpointer, materialize, materialized

LINKS_PER_LANE = 100_000
LINKS_PER_TASK = 50_000
MAX_BASIS = 20
# The values of all nodes and problems are broadcast at each step if they fit within this limit.
MAX_BROADCAST_BYTES = 8 * 2**20

# Convergence threshold for the residual norm, relative to the solution norm.
_TOLERANCE = 1e-13
_STEPS_PER_PASS = 5
# A restart cycle has stalled if its residual exceeds this fraction of the smallest one so far.
_STALLED = 0.999
_PLACE = ("problem", "node", "lanes")
# Estimated size of a value row, excluding its problem and node identifiers.
_ROW_BYTES = 64


class _PartitionedEdges(NamedTuple):
    """Cached, pre-partitioned links, and whether to join values to them by broadcast."""

    rows: DataFrame
    by_broadcast: bool


@materialized
def propagate(
    links: DataFrame, seeds: DataFrame, wanted: Column | None = None
) -> DataFrame:
    """Solve ``value(target) = seed(target) + sum of weight * value(source)`` over the links.

    ``seeds`` and the result have the columns ``problem``, ``node`` and ``value``. ``wanted`` is an
    optional predicate on the first two that filters the result. Problems share the links and are
    otherwise independent. Each keeps some state on the driver, so pass at most a few thousand.

    Seeds must be positive, weights non-negative, and value must decay around every cycle, as it
    does in a damped or absorbing walk. Nodes with a negligible value may be omitted.
    """
    wanted = F.lit(True) if wanted is None else wanted
    seeds = seeds.select("problem", "node", "value")
    values, unsolved = _solve(links, seeds, wanted, may_restart=False)
    if not unsolved:
        return values

    def solve_with_restarts(links: DataFrame, seeds: DataFrame) -> DataFrame:
        return _solve(links, seeds, F.lit(True), may_restart=True)[0]

    seeds = seeds.where(F.col("problem").isin(unsolved))
    return values.union(
        solve_contracted(links, seeds, solve_with_restarts).where(wanted)
    )


def _solve(
    links: DataFrame, seeds: DataFrame, wanted: Column, may_restart: bool
) -> tuple[DataFrame, list]:
    """Return the values matching ``wanted`` and the problems left unsolved at the basis limit."""
    spark = links.sparkSession
    state_checkpointer = IterationCheckpointer(spark)
    result_checkpointer = IterationCheckpointer(spark)
    problem_type = seeds.schema["problem"].dataType.simpleString()

    def with_coefficients(
        df: DataFrame, coeffs_by_problem: dict[object, np.ndarray]
    ) -> DataFrame:
        records = (
            (problem, coeffs.tolist()) for problem, coeffs in coeffs_by_problem.items()
        )
        coeffs_df = create_literal_df(
            spark, records, f"problem {problem_type}, factors array<double>"
        )
        return df.join(F.broadcast(coeffs_df), "problem")

    with _partition_edges(links, seeds) as (links, seeds):
        # For the step matrix A, x = b + A x has the same solution as x = (b + A b + ...) + A^n x.
        rhs = seeds
        for _ in range(_STEPS_PER_PASS - 1):
            rhs = _sum_values(seeds.union(_propagate_values(rhs, links)))
        state = state_checkpointer.materialize(rhs).select(
            *_PLACE, F.array("value").alias("basis")
        )

        solvers: dict[object, _KrylovState] = {}
        solved, unsolved, size = seeds.drop("lanes").limit(0), [], 1
        while True:
            is_basis_full = size == MAX_BASIS
            state = state_checkpointer.materialize(_with_image(state, size, links))
            solution_coeffs, next_vector_coeffs = {}, {}
            for problem, products in _inner_products(state):
                solver = solvers.setdefault(problem, _KrylovState())
                if solver.solve(with_last=products[:, 0]):
                    solution_coeffs[problem] = solver.factors
                elif not is_basis_full:
                    next_vector_coeffs[problem] = solver.extend(
                        with_image=products[:, 1]
                    )
                elif may_restart:
                    solution_coeffs[problem], next_vector_coeffs[problem] = (
                        solver.restart()
                    )
                else:
                    unsolved.append(problem)

            if solution_coeffs:
                updates = with_coefficients(state.where(wanted), solution_coeffs)
                partials = solved.union(
                    updates.select(
                        "problem", "node", _linear_combination(F.col("basis"))
                    )
                )
                solved = result_checkpointer.materialize(_sum_values(partials))
            if not next_vector_coeffs:
                return (
                    solved.withColumn("value", F.greatest("value", F.lit(0.0))),
                    unsolved,
                )
            vector = _linear_combination(F.array_append("basis", F.col("image")))
            basis = (
                F.array(vector) if is_basis_full else F.array_append("basis", vector)
            )
            state = with_coefficients(state, next_vector_coeffs).select(
                *_PLACE, basis.alias("basis")
            )
            size = 1 if is_basis_full else size + 1


class _KrylovState:
    """Driver-side GMRES state for one problem: the Gram and Hessenberg matrices of its basis."""

    def __init__(self) -> None:
        self._gram = np.zeros((0, 0))
        self._images = np.zeros((1, 0))
        self.factors, self._residual = np.zeros(0), np.inf
        self._found_size = 0.0
        self._least_residual = np.inf

    def solve(self, with_last: np.ndarray) -> bool:
        """Refit ``factors`` using the latest vector's inner products; return True if converged."""
        self._gram = np.pad(self._gram, (0, 1))
        self._gram[-1] = self._gram[:, -1] = with_last
        norms = np.sqrt(self._gram.diagonal())
        system = (
            (np.eye(*self._images.shape) - self._images) * norms[:, None] / norms[:-1]
        )
        rhs = np.eye(len(norms))[0] * norms[0]
        orthogonal, triangular = np.linalg.qr(system, "complete")
        *rotated_rhs, residual = rhs @ orthogonal
        coeffs = np.linalg.solve(triangular[:-1], rotated_rhs)
        self.factors, self._residual = np.append(coeffs / norms[:-1], 0), abs(residual)
        self._found_size = max(self._found_size, np.linalg.norm(coeffs))
        return self._residual <= _TOLERANCE * self._found_size

    def restart(self) -> tuple[np.ndarray, np.ndarray]:
        """Reset the basis and return the coefficients of a partial solution and of its residual.

        Restarted GMRES can stall. If so, fall back to fixed-point iteration, which always converges.
        """
        e1, partial = np.eye(len(self._gram))[0], self.factors[:-1]
        if self._residual < _STALLED * self._least_residual:
            self._least_residual = self._residual
        else:
            powers = (
                np.linalg.matrix_power(self._images[:-1], n)
                for n in range(len(partial))
            )
            partial = sum(powers) @ e1[:-1]
        residual = e1 - np.append(partial, 0) + self._images @ partial
        self._gram, self._images = np.zeros((0, 0)), np.zeros((1, 0))
        return np.append(partial, 0), np.append(residual, 0)

    def extend(self, with_image: np.ndarray) -> np.ndarray:
        """Return the next vector as coefficients of the basis and of the latest vector's image."""
        norms = np.sqrt(self._gram.diagonal())
        # Solving with the computed inner products compensates for orthogonality lost to rounding.
        cosines = self._gram / np.outer(norms, norms)
        projection = np.linalg.lstsq(cosines, with_image / norms)[0] / norms
        self._images = np.pad(self._images, (0, 1))
        self._images[:, -1] = [*projection, norms[-1]]
        return np.append(-projection, 1) / norms[-1]


@contextmanager
def _partition_edges(
    links: DataFrame, seeds: DataFrame
) -> Iterator[tuple[_PartitionedEdges, DataFrame]]:
    """Partition and cache the links once, salting sources with a high out-degree.

    ``lane`` is a link's salt. ``lanes``, also added to the seeds, is a node's number of salts.
    If the values are small enough to broadcast, links are partitioned by target and a propagation
    step needs no shuffle.
    """
    links = materialize(links.select("source", "target", "weight"))
    seeds = materialize(seeds)
    n_messages, value_bytes = _estimate_step_size(links, seeds)
    use_broadcast = value_bytes <= MAX_BROADCAST_BYTES
    partition_cols = ["target"] if use_broadcast else ["source", "lane"]
    n_partitions = min(
        n_messages // LINKS_PER_TASK + 1, shuffle_partitions(links.sparkSession)
    )
    hubs = materialize(
        links.groupBy("source")
        .agg(F.ceil(F.count("*") / LINKS_PER_LANE).alias("lanes"))
        .where(F.col("lanes") > 1)
    )

    def with_salt_count(df: DataFrame, node_col: str) -> DataFrame:
        return lookup(df, hubs.toDF(node_col, "lanes"), [node_col], "left").fillna(
            1, "lanes"
        )

    salt = F.pmod(F.hash("target"), "lanes").alias("lane")
    partitioned = (
        materialize(
            with_salt_count(
                with_salt_count(links, "source").select(*links.columns, salt), "target"
            )
        )
        .repartition(n_partitions, *partition_cols)
        .sortWithinPartitions(partition_cols)
        .persist()
    )
    try:
        # The planner only uses a cached DataFrame's partitioning once the cache is populated.
        partitioned.count()
        seeds = materialize(with_salt_count(seeds, "node").select(*_PLACE, "value"))
        yield _PartitionedEdges(partitioned, use_broadcast), seeds
    finally:
        partitioned.unpersist()


def _estimate_step_size(links: DataFrame, seeds: DataFrame) -> tuple[int, int]:
    """Return upper bounds on a step's message count and the byte size of its aggregated values."""

    def get_distinct_count_and_bytes(names: DataFrame) -> tuple[int, int]:
        length = F.octet_length(F.col("name").cast("string"))
        return (
            names.toDF("name")
            .distinct()
            .agg(F.count("*"), F.zeroifnull(F.sum(length)))
            .first()
        )

    endpoints = links.select(F.explode(F.array("source", "target")))
    n_nodes, node_bytes = get_distinct_count_and_bytes(
        endpoints.union(seeds.select("node"))
    )
    n_problems, problem_bytes = get_distinct_count_and_bytes(seeds.select("problem"))
    value_bytes = (
        n_problems * (node_bytes + n_nodes * _ROW_BYTES) + n_nodes * problem_bytes
    )
    return n_problems * links.count(), value_bytes


def _propagate_values(values: DataFrame, links: _PartitionedEdges) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    values = values.select("problem", F.col("node").alias("source"), "value", salt)
    return (
        (F.broadcast(values) if links.by_broadcast else values)
        .join(links.rows, ["source", "lane"])
        .select("problem", "target", "lanes", F.col("weight") * F.col("value"))
        .toDF(*_PLACE, "value")
    )


def _sum_values(values: DataFrame) -> DataFrame:
    return values.groupBy(values.columns[:-1]).agg(F.sum("value").alias("value"))


def _with_image(state: DataFrame, size: int, links: _PartitionedEdges) -> DataFrame:
    """Add ``image``, the latest vector after one pass of propagation, including newly reached nodes."""
    values = state.select(*_PLACE, F.element_at("basis", -1).alias("value"))
    for _ in range(_STEPS_PER_PASS):
        values = _sum_values(_propagate_values(values, links))
    return state.join(values, list(_PLACE), "full").select(
        *_PLACE,
        F.coalesce("basis", F.array_repeat(F.lit(0.0), size)).alias("basis"),
        F.zeroifnull("value").alias("image"),
    )


def _inner_products(state: DataFrame) -> Iterator[tuple[object, np.ndarray]]:
    """Yield, per problem, each basis vector's inner products with the latest vector and its image."""
    products = (
        state.select(
            "problem", "image", F.element_at("basis", -1).alias("last"), "basis"
        )
        .select(
            "problem", "image", "last", F.posexplode("basis").alias("vector", "entry")
        )
        .groupBy("problem", "vector")
        .agg(
            *(
                F.sum(F.col("entry") * F.col(name)).alias(name)
                for name in ("last", "image")
            )
        )
    )
    for problem, group in (
        products.toArrow().to_pandas().sort_values("vector").groupby("problem")
    ):
        yield problem, group[["last", "image"]].to_numpy()


def _linear_combination(vectors: Column) -> Column:
    terms = F.zip_with(vectors, "factors", lambda entry, coeff: entry * coeff)
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
