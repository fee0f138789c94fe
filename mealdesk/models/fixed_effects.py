"""Least squares regression with multiple fixed effects, each of which may have millions of levels.

Variables are demeaned by alternating projections: each fixed effect is fitted in turn to the
residuals of the others until convergence. The final regression on the residuals has only a few
coefficients. Iterations never rewrite the input rows; they only replace the effect tables.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from mealdesk.operators.joins import join_null_safe
from mealdesk.sources.workspace import IterationCheckpoint, materialize

# A regressor with a sum of squares below this is treated as having no within-group variation.
_MIN_VARIATION = 1e-9


def regress_within_groups(
    df: DataFrame,
    outcome: str,
    regressors: Sequence[str],
    groups: Sequence[str],
    cluster: str,
    tolerance: float = 1e-3,
    max_iter: int = 100,
) -> DataFrame:
    """Return one row per ``regressor``, with its ``effect`` on ``outcome`` and a ``std_error``.

    Standard errors are cluster-robust, clustered by ``cluster``. Both values are null for a
    regressor with no within-group variation. Demeaning iterates until the relative change in every
    variable's sum of squares is within ``tolerance``. Raises ArithmeticError if it does not
    converge in ``max_iter`` iterations.
    """
    variables = [*regressors, outcome]
    df = df.select(*dict.fromkeys([cluster, *groups]), *variables)
    df = materialize(
        _compute_residuals(df, groups, variables, tolerance, max_iter), "residuals"
    )
    gram = _compute_gram_matrix(df, variables)

    gram_inv = np.linalg.pinv(gram[:-1, :-1], hermitian=True)
    coefficients = gram_inv @ gram[:-1, -1]
    fitted = sum(
        col(name) * float(coef) for name, coef in zip(regressors, coefficients)
    )
    scores = df.groupBy(cluster).agg(
        *(F.sum(col(name) * (col(outcome) - fitted)).alias(name) for name in regressors)
    )
    variances = (
        gram_inv @ _compute_gram_matrix(scores, regressors) @ gram_inv
    ).diagonal()

    is_constant = gram.diagonal()[:-1] <= _MIN_VARIATION
    estimates = {
        "regressor": list(regressors),
        "effect": pa.array(coefficients, mask=is_constant),
        "std_error": pa.array(np.sqrt(variances.clip(min=0)), mask=is_constant),
    }
    return df.sparkSession.createDataFrame(pa.table(estimates))


def _compute_residuals(
    df: DataFrame,
    groups: Sequence[str],
    variables: Sequence[str],
    tolerance: float,
    max_iter: int,
) -> DataFrame:
    means = struct(*(avg(name).alias(name) for name in variables)).alias("_effects")
    checkpoints = {group: IterationCheckpoint("group_effects") for group in groups}
    effects: dict[str, DataFrame] = {}
    sum_squares = _compute_gram_matrix(df, variables).diagonal()
    for _ in range(max_iter):
        for group in groups:
            effects.pop(group, None)
            partial_residuals = _subtract_effects(df, effects, variables)
            effects[group] = checkpoints[group].store(
                partial_residuals.groupBy(group).agg(means)
            )
        residuals = _subtract_effects(df, effects, variables)
        previous = sum_squares
        sum_squares = _compute_gram_matrix(residuals, variables).diagonal()
        if np.allclose(sum_squares, previous, rtol=tolerance, atol=_MIN_VARIATION):
            return residuals
    raise ArithmeticError(f"The group effects haven't settled after {max_iter} passes")


def _subtract_effects(
    df: DataFrame, effects: Mapping[str, DataFrame], variables: Sequence[str]
) -> DataFrame:
    demeaned = {name: col(name) - col("_effects")[name] for name in variables}
    for group, effects_df in effects.items():
        df = (
            join_null_safe(df, effects_df, [group], "inner")
            .withColumns(demeaned)
            .drop("_effects")
        )
    return df


def _compute_gram_matrix(df: DataFrame, col_names: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix (X'X) of the given columns as a small local array."""
    cols = [col(name).cast("double") for name in col_names]
    sums = df.agg(*(F.sum(left * right) for left in cols for right in cols)).first()
    return np.array([total or 0.0 for total in sums]).reshape(
        len(col_names), len(col_names)
    )
