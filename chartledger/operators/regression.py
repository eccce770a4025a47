"""Linear regression in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def fit_ridge(
    rows: DataFrame, features: Sequence[str], target: str, penalty: float = 1.0
) -> Column:
    """Fit a ridge regression of ``target`` on ``features`` with an intercept, and return the prediction column.

    Only the sums of products are collected to the driver. The L2 penalty shrinks all weights towards 0, so the
    model is still usable with few or no training rows.
    """
    terms = ["1D", *features, target]
    upper_indices = np.triu_indices(len(terms))
    products_sql = ", ".join(
        f"coalesce(sum({terms[i]} * {terms[j]}), 0)" for i, j in zip(*upper_indices)
    )
    moments = np.zeros((len(terms), len(terms)))
    moments[upper_indices] = moments.T[upper_indices] = rows.selectExpr(
        f"array({products_sql})"
    ).first()[0]
    weights = np.linalg.solve(
        moments[:-1, :-1] + penalty * np.eye(len(terms) - 1), moments[:-1, -1]
    )
    # Round away floating-point differences caused by summation order, so that reruns produce the same model.
    return expr(
        " + ".join(f"({weight:.6f}D) * {term}" for weight, term in zip(weights, terms))
    )
