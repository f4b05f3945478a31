"""A solver for sparse linear systems stored as graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matchmart.operators.graph import edge_join
from matchmart.scratch import IterationCheckpointer


class NotConvergedError(RuntimeError):
    """The solver did not converge within the iteration limit."""


def solve_symmetric(
    equations: DataFrame, edges: DataFrame, tolerance: float, max_iterations: int = 1000
) -> DataFrame:
    """Solve for each ``node``'s ``value`` = (``constant`` + weighted neighbour sum) / ``diagonal``.

    ``edges`` (``src``, ``dst``, ``weight``) holds the neighbour weights and must contain both
    directions of every edge. Each diagonal must exceed its node's total weight (strict diagonal
    dominance). The result satisfies every equation to within ``tolerance``.

    Uses the Chronopoulos and Gear (1989) variant of Jacobi-preconditioned conjugate gradients. It
    computes all inner products in a single reduction, so an iteration is one pass over the edges.
    """
    # The preconditioned residual z, and its product with the system matrix A.
    z_expr = "(residual / diagonal)"
    az_expr = "(residual - neighbour_gaps)"
    metric_exprs = {
        "error": expr(f"sum({z_expr} * residual)"),
        "curvature": expr(f"sum({z_expr} * {az_expr})"),
        "widest_gap": expr(f"coalesce(max(abs({z_expr})), 0)"),
    }
    state = equations.selectExpr(
        "node",
        "double(diagonal) AS diagonal",
        "double(constant) AS residual",
        *(
            f"0D AS {name}"
            for name in ("value", "direction", "image", "neighbour_gaps")
        ),
    )
    aggs = [F.sum(name).alias(name) for name in state.columns[1:]]

    checkpointer = IterationCheckpointer(edges.sparkSession)
    prev_error = None
    alpha = 1.0
    with edge_join(edges) as join_edges:
        for _ in range(max_iterations):
            z_df = state.selectExpr("node", f"{z_expr} AS gap")
            messages = join_edges(z_df).selectExpr(
                "dst AS node", "gap * weight AS neighbour_gaps"
            )
            grouped = state.unionByName(messages, allowMissingColumns=True).groupBy(
                "node"
            )
            state, metrics = checkpointer.advance(grouped.agg(*aggs), **metric_exprs)
            if metrics["widest_gap"] <= tolerance:
                return state.select("node", "value")

            beta = metrics["error"] / prev_error if prev_error else 0.0
            alpha = metrics["error"] / (
                metrics["curvature"] - beta * metrics["error"] / alpha
            )
            prev_error = metrics["error"]
            direction = f"({z_expr} + {beta}D * direction)"
            a_direction = f"({az_expr} + {beta}D * image)"
            state = state.selectExpr(
                "node",
                "diagonal",
                f"residual - {alpha}D * {a_direction} AS residual",
                f"value + {alpha}D * {direction} AS value",
                f"{direction} AS direction",
                f"{a_direction} AS image",
                "0D AS neighbour_gaps",
            )
    raise NotConvergedError(
        f"No solution within {tolerance} after {max_iterations} iterations"
    )
