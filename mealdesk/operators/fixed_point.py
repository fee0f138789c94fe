"""Distributed solver for linear systems of the form x = c + A x, with any number of unknowns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from mealdesk.operators.joins import lookup, union_all
from mealdesk.sources.workspace import IterationCheckpoint, materialize

NUM_HUBS = 256
MAX_ITERATIONS = 500

_TOLERANCE = 1e-12


def solve_fixed_point(
    constants: DataFrame,
    weights: DataFrame,
    hubs: int = NUM_HUBS,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Solve x[id] = constant[id] + sum(weight * x[other_id]) for x.

    ``constants`` has one row per unknown, with its ``id`` and one double column per system to
    solve. ``weights`` has ``id``, ``other_id`` and a non-negative ``weight``, and must form a
    matrix with spectral radius below 1. The result has the same shape as ``constants``.

    Uses block Jacobi iteration. Each iteration adds the residual to every unknown and computes the
    new residuals in Spark. The ``hubs`` unknowns with the highest total weight are solved jointly
    as one block, which avoids hundreds of iterations spent propagating values among them.
    Raises ArithmeticError if the solution doesn't converge within ``max_passes`` iterations.
    """
    value_cols = constants.drop("id").columns
    residual_cols = {name: f"_lacks_{name}" for name in value_cols}
    weights = materialize(weights, "weights")
    checkpoint = IterationCheckpoint("solution")
    block = _HubBlock(weights, hubs)

    state = constants.select(
        "id", *(col(name).alias(resid) for name, resid in residual_cols.items())
    )
    state = checkpoint.store(state.withColumns(dict.fromkeys(value_cols, lit(0.0))))
    for _ in range(max_passes):
        deltas = block.steps(
            state.select("id", *residual_cols.values()).toDF("id", *value_cols),
            value_cols,
        )
        applied = deltas.withColumns(
            {resid: -col(name) for name, resid in residual_cols.items()}
        )
        propagated = lookup(
            weights, deltas.withColumnRenamed("id", "other_id"), ["other_id"]
        ).select(
            "id",
            *(
                (col("weight") * col(name)).alias(resid)
                for name, resid in residual_cols.items()
            ),
        )
        sums = (
            F.sum(name).alias(name) for name in [*value_cols, *residual_cols.values()]
        )
        state = checkpoint.store(
            union_all([state, applied, propagated]).groupBy("id").agg(*sums)
        )
        errors = (
            F.abs(resid) / (1 + F.abs(name)) for name, resid in residual_cols.items()
        )
        if state.where(greatest(lit(0.0), *errors) > _TOLERANCE).isEmpty():
            return state.select(*constants.columns)
    raise ArithmeticError(f"The equations haven't settled after {max_passes} passes")


class _HubBlock:
    """The subsystem for a fixed number of hub unknowns, stored as a small dense matrix."""

    def __init__(self, weights: DataFrame, size: int) -> None:
        totals = weights.groupBy("other_id").agg(F.sum("weight").alias("load"))
        self._ids = [
            row.other_id for row in totals.orderBy(desc("load"), "other_id").take(size)
        ]
        hub_edges = weights.where(
            col("id").isin(self._ids) & col("other_id").isin(self._ids)
        )
        index_by_id = {hub_id: index for index, hub_id in enumerate(self._ids)}
        self._system = np.identity(len(index_by_id))
        for hub_id, other_id, weight in (
            hub_edges.groupBy("id", "other_id").sum("weight").collect()
        ):
            self._system[index_by_id[hub_id], index_by_id[other_id]] -= weight

    def steps(self, residuals: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Return each unknown's update: the exact block solution for hubs, else its residual."""
        is_hub = col("id").isin(self._ids)
        hubs_pdf = (
            residuals.where(is_hub).toArrow().to_pandas().set_index("id").loc[self._ids]
        )
        hubs_pdf[value_cols] = np.linalg.solve(
            self._system, hubs_pdf[value_cols].to_numpy()
        )
        solved = residuals.sparkSession.createDataFrame(
            hubs_pdf.reset_index(), residuals.schema
        )
        return residuals.where(~is_hub).unionByName(solved)
