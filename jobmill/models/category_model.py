"""Naive Bayes classifier that predicts a posting's main category from its title and employer.

The model is a table of weights per token and category, trained with a single aggregation. Scoring
joins the weights to each distinct text and sums them within its row. Neither the vocabulary nor the
set of employers has to fit in memory, and the text-by-category cross product is never materialized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_remove,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    lit,
    log,
    log1p,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from jobmill.functions.binding import evaluate_once
from jobmill.functions.categories import parse_categories
from jobmill.models.features import fingerprint, to_fixed_point, text_tokens
from jobmill.operators.frames import share_of_total, union_by_name
from jobmill.operators.skew import splittable_join
from jobmill.schema import CATEGORIES
from jobmill.session import checkpoint

# Sentinel token added to every posting. Its weights are the log priors of the categories.
PRIOR_TOKEN = ""

# Limits on the part of the model that is broadcast to every task: at most 2 MB of weights.
SHARED_TOKENS = 4096
SHARED_WEIGHTS = 2**18

# A packed weight is the category index followed by this many bits of fixed-point weight (1e-6).
_WEIGHT_BITS = 32


def main_category() -> Column:
    """Return the name of the first listed category as `actual_category`, or null if none."""
    first_category = get(parse_categories(col(CATEGORIES)), 0)
    return first_category["category_name"].alias("actual_category")


def train_category_model(train_df: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """Train on postings with an `actual_category` and return `(token, category, weight)` rows.

    Each token's counts are smoothed towards the category priors. Unseen token-category pairs then
    have zero weight and do not need to be stored.

    Args:
        smoothing: Strength of the prior, as a pseudo-count of postings per token.
    """
    tokens = train_df.select(explode(_tokens()).alias("token"), "actual_category")
    counts = checkpoint(
        tokens.groupBy("token", col("actual_category").alias("category")).count()
    )
    is_prior = col("token") == PRIOR_TOKEN
    prior = col("share")
    priors = counts.filter(is_prior).select(
        "category", share_of_total("count").alias("share")
    )
    token_weight = log1p(col("count") / (prior * smoothing))
    weight = when(is_prior, log(prior)).otherwise(token_weight)
    return counts.join(priors, "category").select(
        "token", "category", weight.alias("weight")
    )


def suggest_categories(
    model: DataFrame, postings: DataFrame, max_broadcast_weights: int = SHARED_WEIGHTS
) -> DataFrame:
    """Add the most likely category as `suggested_category`, null only if the model is empty.

    Args:
        max_broadcast_weights: Maximum number of weights to broadcast for the most frequent tokens.
            The rest use a shuffle join, so this affects only performance.
    """
    keyed = postings.withColumn("tokens", _tokens()).withColumn(
        "text_key", fingerprint("tokens")
    )
    texts = keyed.select("text_key", "tokens").distinct()
    occurrences = texts.select(
        "text_key", explode(array_remove("tokens", PRIOR_TOKEN)).alias("token")
    )
    is_prior = col("token") == PRIOR_TOKEN
    category_idx = (
        (row_number().over(Window.orderBy("category")) - 1).cast("long").alias("number")
    )
    priors = model.filter(is_prior)
    priors = priors.select(
        category_idx, to_fixed_point("weight").alias("score"), "category"
    )
    packed = shiftleft("number", _WEIGHT_BITS) + to_fixed_point("weight")
    weights = model.filter(~is_prior).join(priors, "category").groupBy("token")
    weights = checkpoint(weights.agg(sort_array(collect_list(packed)).alias("weights")))

    prior_array = priors.agg(sort_array(collect_list(struct(*priors.columns)))).scalar()
    text_weights = _collect_token_weights(
        occurrences, weights, max_broadcast_weights
    ).withColumn("priors", prior_array)
    argmax = evaluate_once(
        col("priors"), lambda priors_col: _argmax_category(col("evidence"), priors_col)
    )
    best_per_text = text_weights.select("text_key", argmax.alias("best"))
    # Token weights are non-negative, so a category with none can only win if it has the top prior.
    majority_class = priors.agg(F.max(struct("score", "category"))).scalar()
    prediction = greatest("best", majority_class)["category"]
    joined = splittable_join(
        keyed, best_per_text.hint("shuffle_hash"), ["text_key"], "left"
    )
    return joined.withColumn("suggested_category", prediction).drop(
        "tokens", "text_key", "best"
    )


def holdout_accuracy(model: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the model and majority-class baseline accuracy on labelled postings."""
    priors = model.filter(col("token") == PRIOR_TOKEN)
    majority_class = priors.agg(
        F.max(struct("weight", "category"))["category"]
    ).scalar()
    actual = col("actual_category")
    labelled = predictions.filter(actual.isNotNull()).withColumn(
        "guess", majority_class
    )
    return labelled.agg(
        count("*").alias("held_out_rows"),
        avg((actual == col("suggested_category")).cast("int")).alias("model_accuracy"),
        avg((actual == col("guess")).cast("int")).alias("baseline_accuracy"),
    )


def _tokens() -> Column:
    return array_append(text_tokens(), PRIOR_TOKEN)


def _collect_token_weights(
    occurrences: DataFrame, weights: DataFrame, max_broadcast_weights: int
) -> DataFrame:
    """Collect the packed weights of each text's tokens into `evidence`, sorted by category.

    A frequent token has a weight for nearly every category, so only its `slot` index is shuffled
    with each text. Its weights are looked up after the last shuffle.
    """
    frequent_tokens = checkpoint(
        _select_frequent_tokens(occurrences, weights, max_broadcast_weights)
    )
    indexed = occurrences.join(
        broadcast(frequent_tokens.select("token", "slot")), "token", "left"
    )
    is_frequent = col("slot").isNotNull()
    rare_weights = splittable_join(
        indexed.filter(~is_frequent), weights.hint("merge"), ["token"]
    )
    aggs = [collect_list(name).alias(name) for name in ("slot", "weights")]
    per_text = (
        union_by_name([indexed.filter(is_frequent), rare_weights])
        .groupBy("text_key")
        .agg(*aggs)
    )

    weight_lookup = frequent_tokens.agg(
        sort_array(collect_list(struct("slot", "weights")))["weights"]
    )
    frequent_weights = transform("slot", lambda slot: col("by_slot")[slot])
    all_weights = sort_array(flatten(concat(frequent_weights, "weights"))).alias(
        "evidence"
    )
    return per_text.withColumn("by_slot", weight_lookup.scalar()).select(
        "text_key", all_weights
    )


def _select_frequent_tokens(
    occurrences: DataFrame, weights: DataFrame, max_weights: int
) -> DataFrame:
    """Return the most frequent tokens with a 0-based `slot`, up to `max_weights` total weights."""
    order = [desc("count"), "token"]
    token_counts = (
        occurrences.groupBy("token").count().join(weights.hint("merge"), "token")
    )
    window = Window.orderBy(*order)
    top_tokens = token_counts.orderBy(*order).limit(SHARED_TOKENS)
    ranked = top_tokens.withColumns(
        {
            "slot": row_number().over(window) - 1,
            "held": F.sum(size("weights")).over(window),
        }
    )
    return ranked.filter(col("held") <= max_weights).select("token", "slot", "weights")


def _argmax_category(packed_weights: Column, priors: Column) -> Column:
    """Return the top `score` and `category` among the categories in `packed_weights`.

    Ties go to the category name that sorts last.
    """

    def get_best(acc: Column) -> Column:
        best, last = acc["best"], acc["last"]
        return when(best["score"] > last["score"], best).otherwise(last)

    def add_weight(acc: Column, packed: Column) -> Column:
        last = acc["last"]
        index = shiftright(packed, _WEIGHT_BITS)
        base_score = when(last["number"] == index, last["score"]).otherwise(
            priors[index]["score"]
        )
        score = base_score + packed.bitwiseAND(2**_WEIGHT_BITS - 1)
        current = struct(score.alias("score"), index.alias("number"))
        return struct(get_best(acc).alias("best"), current.alias("last"))

    def finalize(acc: Column) -> Column:
        category = priors[get_best(acc)["number"]]["category"]
        return struct(get_best(acc)["score"].alias("score"), category.alias("category"))

    initial = lit(None).cast("struct<score: bigint, number: bigint>")
    return aggregate(
        packed_weights,
        struct(initial.alias("best"), initial.alias("last")),
        add_weight,
        finalize,
    )
