"""Toxicity classification based on compression distance.

Each text window is compressed with two zstandard dictionaries, one trained on toxic text and one on
non-toxic text. The window's margin measures how much better the toxic dictionary does, in bytes. A
document is scored by its maximum margin, so one insult in a long text is not averaged away. The
decision threshold is then calibrated on the labelled documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, lit

from jobmill.llm.documents import address, join_by_address, unwrap_doc
from jobmill.llm.tasks import map_texts
from jobmill.llm.toxicity_dictionaries import (
    CompressionDictionaries,
    TrainingConfig,
    train_dictionaries,
)
from jobmill.operators.skew import splittable_join
from jobmill.sources.scratch import materialize


@dataclass(frozen=True)
class Calibration:
    """A logistic curve that maps margins to probabilities and equals 0.5 at `threshold`."""

    threshold: float
    slope: float

    def probability(self, margin: Column) -> Column:
        """Return the toxicity probability for a margin, or 0 if the margin is null."""
        sigmoid = 1 / (1 + exp(self.slope * (self.threshold - margin)))
        return coalesce(sigmoid, lit(0.0))


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on `labels` (`doc_id`, `toxic`) and score the full text of every row.

    The result has `doc_id`, `score` from 0 to 1, `predicted` (1 if the score is at least 0.5), the
    `margin` of the `worst_window`, and the document's `address`. Scores depend only on the text, so
    identical texts score the same. Null, empty and wordless texts score 0, as do all texts if there
    are no toxic labels. Duplicate rows and rows with a null id are scored normally; other columns
    are ignored. Label rows containing a null are ignored, and an id is toxic if any of its labels
    is. Empty input produces an empty result.
    """
    labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    dictionaries = train_dictionaries(docs, labels, config)
    margins = materialize(compute_compression_margins(docs, dictionaries), "toxicity")

    labelled = splittable_join(
        margins.filter(col("margin").isNotNull()), labels, ["doc_id"]
    )
    # Windows are short, so there are only a few dozen distinct margins to collect.
    histogram = labelled.groupBy("margin").agg(
        count_if("toxic"), count_if(~col("toxic"))
    )
    score = calibrate(histogram.collect()).probability(col("margin"))
    predicted = (score >= 0.5).cast("int").alias("predicted")
    detail_cols = ("margin", "worst_window", "address")
    return margins.select("doc_id", score.alias("score"), predicted, *detail_cols)


def drop_toxic(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Drop the rows that `classify_toxicity` predicts to be toxic, leaving columns unchanged."""
    toxic_docs = classify_toxicity(docs, labels, config).filter(col("predicted") == 1)
    return unwrap_doc(
        join_by_address(docs, toxic_docs.select("address").distinct(), "left_anti")
    )


def compute_compression_margins(
    docs: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    """Return each row's `doc_id`, `address`, maximum `margin` and `worst_window`.

    The margin and window are null if the text has no words.
    """
    worst_window = map_texts(
        dictionaries.scorer, "struct<margin: int, worst_window: string>"
    )
    scored = docs.select("doc_id", address(), worst_window.alias("worst"))
    return scored.select("doc_id", "address", "worst.*")


def calibrate(histogram: Sequence[tuple[int, int, int]]) -> Calibration:
    """Fit a logistic curve to `(margin, toxic count, non-toxic count)` rows.

    The threshold is the midpoint between adjacent margins that minimizes classification errors.
    Ties go to the highest threshold, which favours keeping borderline documents. The slope is then
    chosen by maximum likelihood.
    """
    margins, toxic_counts, non_toxic_counts = (
        np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    false_negatives = np.cumsum([0, *toxic_counts])
    false_positives = non_toxic_counts.sum() - np.cumsum([0, *non_toxic_counts])
    split_idx = len(margins) - int((false_negatives + false_positives)[::-1].argmin())
    if not toxic_counts.any():
        return Calibration(float("inf"), 1.0)
    edges = [margins[0] - 1, *margins, margins[-1] + 1]
    threshold = float(edges[split_idx] + edges[split_idx + 1]) / 2

    slopes = np.geomspace(0.05, 4, 40)
    logits = np.outer(slopes, margins - threshold)
    losses = (
        np.logaddexp(0, -logits) @ toxic_counts
        + np.logaddexp(0, logits) @ non_toxic_counts
    )
    return Calibration(threshold, float(slopes[losses.argmin()]))
