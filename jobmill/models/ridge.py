"""Distributed ridge regression on token sets, with one weight per token stored in a DataFrame.

The normal equations are solved by conjugate gradients with a diagonal preconditioner. Each
iteration runs one join and two aggregations and collects only three sums to the driver, so neither
the vocabulary nor the set of employers has to fit in memory.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
)

from jobmill.operators.skew import broadcast_if_small, splittable_join
from jobmill.session import checkpoint

logger = logging.getLogger(__name__)


def fit_ridge(
    examples: DataFrame, penalty: float, tolerance: float, max_iterations: int
) -> DataFrame:
    """Fit a `weight` per `token`, modelling `label` as the sum over an example's distinct `tokens`.

    Args:
        penalty: L2 regularization strength, which shrinks the weights of rare tokens toward zero.
        tolerance: Stop when the gradient norm falls to this fraction of its initial value.
        max_iterations: Stop with a warning if the fit has not converged after this many iterations.
    """
    indexed = examples.withColumn("example", monotonically_increasing_id())
    example_tokens = checkpoint(
        indexed.select("example", "label", explode("tokens").alias("token"))
    )
    gradient, scale, direction, hessian_product = map(
        col, ("gradient", "scale", "direction", "bend")
    )
    state = example_tokens.groupBy("token").agg(
        F.sum("label").alias("gradient"), (1 / (count("*") + penalty)).alias("scale")
    )
    state = checkpoint(
        state.withColumns({"weight": lit(0.0), "direction": gradient * scale})
    )
    norm_sq = initial_norm_sq = (
        state.agg(F.sum(gradient * gradient * scale)).first()[0] or 0.0
    )
    use_broadcast = broadcast_if_small(state) is not state

    for _ in range(max_iterations):
        if norm_sq <= tolerance**2 * initial_norm_sq:
            break
        state = checkpoint(
            _with_hessian_product(state, example_tokens, penalty, use_broadcast)
        )
        products = (
            direction * hessian_product,
            gradient * hessian_product * scale,
            hessian_product * hessian_product * scale,
        )
        curvature, cross_term, quadratic_term = state.agg(*map(F.sum, products)).first()
        step_size = norm_sq / curvature
        prev_norm_sq = norm_sq
        norm_sq += step_size * step_size * quadratic_term - 2 * step_size * cross_term
        next_gradient = gradient - step_size * hessian_product
        state = state.select(
            "token",
            scale,
            (col("weight") + step_size * direction).alias("weight"),
            next_gradient.alias("gradient"),
            (next_gradient * scale + norm_sq / prev_norm_sq * direction).alias(
                "direction"
            ),
        )
    if norm_sq > tolerance**2 * initial_norm_sq:
        logger.warning(
            "the regression has not converged after %d iterations", max_iterations
        )
    return state.select("token", "weight")


def _with_hessian_product(
    state: DataFrame, example_tokens: DataFrame, penalty: float, use_broadcast: bool
) -> DataFrame:
    """Add the product of the Hessian and the search direction as the `bend` column."""
    directions = state.select("token", "direction")
    joined = splittable_join(
        example_tokens,
        broadcast(directions) if use_broadcast else directions,
        ["token"],
    )
    prediction_deltas = joined.groupBy("example").agg(
        F.sum("direction").alias("shift"), collect_list("token").alias("tokens")
    )
    by_token = prediction_deltas.select(
        "shift", explode("tokens").alias("token")
    ).groupBy("token")
    unregularized = state.join(by_token.agg(F.sum("shift").alias("bend")), "token")
    return unregularized.withColumn("bend", col("bend") + penalty * col("direction"))
