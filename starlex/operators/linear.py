"""Solvers for sparse symmetric linear systems, with the matrix and vectors stored as DataFrames."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, monotonically_increasing_id

from starlex.operators.joins import (
    HotKeySplit,
    Measured,
    lookup,
    materialize_and_measure,
)
from starlex.operators.parallelism import ensure_parallelism
from starlex.scratch import materialize, materialize_with_metrics, store

JoinCouplings = Callable[[DataFrame], DataFrame]

_VECTOR_COLUMNS = (
    "diagonal",
    "solution",
    "residual",
    "direction",
    "direction_image",
    "image",
)
_SCALED_RESIDUAL = "residual / diagonal"


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


def solve_symmetric(
    equations: DataFrame,
    couplings: DataFrame,
    tolerance: float = 1e-8,
    max_passes: int = 2000,
) -> DataFrame:
    """Solve ``A x = target`` for a symmetric positive definite ``A``, adding a ``solution`` column.

    ``equations`` has one row ``(node, diagonal, target, ...)`` per unknown. ``couplings`` holds the
    off-diagonal entries of both triangles of ``A`` as ``(node, other, coefficient)`` and should be
    materialized. Iteration stops when the max norm of the scaled residual falls to ``tolerance``
    times its initial value. The max norm keeps one large error from being averaged out over
    billions of unknowns.
    """
    # Replace node keys with numeric IDs to make the joins in each iteration cheaper.
    equations, is_small = materialize_and_measure(
        equations.withColumn("_id", monotonically_increasing_id())
    )
    node_ids = Measured(equations.select("node", "_id"), is_small)
    for node_col in ("node", "other"):
        couplings = lookup(
            couplings, node_ids.renamed(node_col, f"{node_col}_id"), node_col
        )
    couplings = couplings.selectExpr(
        "node_id AS node", "other_id AS other", "coefficient"
    )
    indexed_equations = equations.withColumn("node", col("_id"))
    with _prepare_couplings_join(materialize(couplings), is_small) as join_couplings:
        solved = _conjugate_gradients(
            indexed_equations, join_couplings, tolerance, max_passes
        )
    return equations.join(solved.selectExpr("node AS _id", "solution"), "_id").drop(
        "_id"
    )


def solve_diagonal_minus_gram(
    equations: DataFrame,
    factors: DataFrame,
    tolerance: float = 1e-8,
    max_passes: int = 2000,
) -> DataFrame:
    """Like ``solve_symmetric``, for ``A = diagonal - B B'``, without forming ``B B'`` explicitly.

    ``factors`` holds the entries of ``B`` as ``(node, link, coefficient)`` and should be cheap to
    re-read. ``A`` is the Schur complement from eliminating one side of a bipartite system. Solving
    it takes about half the iterations of the full system and needs no state for that side.
    """
    equations = store(equations.withColumn("_id", monotonically_increasing_id()))
    node_ids = Measured(
        equations.select("node", "_id").hint("shuffle_hash"), small=False
    )
    factors = store(lookup(factors, node_ids, "node").drop("node"))
    b_transposed = factors.selectExpr("link AS node", "_id AS other", "coefficient")
    b_negated = factors.selectExpr(
        "_id AS node", "link AS other", "-coefficient AS coefficient"
    )
    with _prepare_couplings_join(
        b_transposed, False
    ) as gather, _prepare_couplings_join(b_negated, False) as scatter:

        def join_couplings(vector: DataFrame) -> DataFrame:
            by_link = gather(vector.hint("merge")).groupBy(col("node").alias("other"))
            return scatter(
                by_link.agg(expr("sum(coefficient * entry) AS entry")).hint("merge")
            )

        indexed_equations = equations.withColumn("node", col("_id"))
        solved = _conjugate_gradients(
            indexed_equations, join_couplings, tolerance, max_passes
        )
    return equations.join(solved.selectExpr("node AS _id", "solution"), "_id").drop(
        "_id"
    )


def _conjugate_gradients(
    equations: DataFrame,
    join_couplings: JoinCouplings,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Run the conjugate gradient method with a Jacobi (diagonal) preconditioner.

    Uses the Chronopoulos and Gear (1989) variant, so each iteration needs one join, one aggregation
    and one checkpoint. Both inner products are computed while checkpointing.
    """
    state = equations.selectExpr(
        "node",
        "double(diagonal) AS diagonal",
        "0D AS solution",
        "double(target) AS residual",
        "0D AS direction",
        "0D AS direction_image",
    )
    metric_exprs = {
        "size": expr(f"sum(residual * {_SCALED_RESIDUAL})"),
        "curvature": expr(f"sum(image * {_SCALED_RESIDUAL})"),
        "worst": expr(f"zeroifnull(max(abs({_SCALED_RESIDUAL})))"),
    }
    initial_max_residual = prev_gamma = alpha = None
    for _ in range(max_passes):
        state, metrics = materialize_with_metrics(
            _with_matvec_product(state, join_couplings), **metric_exprs
        )
        initial_max_residual = initial_max_residual or metrics["worst"]
        if metrics["worst"] <= tolerance * initial_max_residual:
            return state
        gamma = metrics["size"]
        curvature = metrics["curvature"]
        if prev_gamma is None:
            beta, alpha = 0.0, gamma / curvature
        else:
            beta = gamma / prev_gamma
            alpha = gamma / (curvature - beta * gamma / alpha)
        state = _advance(state, beta, alpha)
        prev_gamma = gamma
    raise ConvergenceError(f"no solution within {max_passes} passes")


@contextmanager
def _prepare_couplings_join(
    couplings: DataFrame, small_vectors: bool
) -> Iterator[JoinCouplings]:
    """Yield a function that joins a vector to cached couplings, avoiding a reshuffle per call."""
    if small_vectors:
        cached = ensure_parallelism(couplings, "node")

        def join(vector: DataFrame) -> DataFrame:
            return cached.join(broadcast(vector), "other")

    else:
        split = HotKeySplit.of(couplings, ["other"])
        num_partitions = int(
            couplings.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        cached = split.cold_rows.repartition(
            num_partitions, "other"
        ).sortWithinPartitions("other")
        join = replace(split, cold_rows=cached).join
    cached.persist()
    try:
        yield join
    finally:
        cached.unpersist()


def _with_matvec_product(state: DataFrame, join_couplings: JoinCouplings) -> DataFrame:
    """Add ``image``, the product of the matrix and the scaled residual."""
    vector = state.selectExpr("node AS other", f"{_SCALED_RESIDUAL} AS entry")
    off_diagonal = join_couplings(vector).selectExpr(
        "node", "coefficient * entry AS image"
    )
    return (
        state.selectExpr("*", "residual AS image")
        .unionByName(off_diagonal, allowMissingColumns=True)
        .groupBy("node")
        .agg(*(expr(f"sum({name}) AS {name}") for name in _VECTOR_COLUMNS))
    )


def _advance(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Update the search direction, weighting the old one by ``beta``, then step by ``alpha``."""
    direction = f"({_SCALED_RESIDUAL} + ({beta!r}D) * direction)"
    direction_image = f"(image + ({beta!r}D) * direction_image)"
    return state.selectExpr(
        "node",
        "diagonal",
        f"solution + ({alpha!r}D) * {direction} AS solution",
        f"residual - ({alpha!r}D) * {direction_image} AS residual",
        f"{direction} AS direction",
        f"{direction_image} AS direction_image",
    )
