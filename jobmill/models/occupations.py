"""Map free-text job titles to occupations using a vocabulary learned from the titles.

Titles often include locations, pay, shifts and slogans that vary widely, while the core job name
recurs. A phrase that frequently appears as a plain title (a whole title with no digits or
punctuation) is therefore treated as an occupation, and each title is mapped to the highest-ranked
such phrase it contains. A title with no match falls back to a generic occupation such as
'engineer' if it contains a word that plain titles end with.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count_if,
    explode,
    lit,
    lower,
    lpad,
    max_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)

from jobmill.functions.text import any_of_pattern
from jobmill.models.features import fingerprint
from jobmill.operators.distribution import QUARTILES, describe, count_by
from jobmill.operators.outliers import is_plausible
from jobmill.operators.salary_reports import salary_stat_columns
from jobmill.operators.skew import broadcast_if_small, splittable_join
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import SALARY, TITLE
from jobmill.session import checkpoint

# Stop words: seniority, employment terms and placeholders that do not identify an occupation.
SENIORITY_WORDS = (
    "trainee",
    "junior",
    "jr",
    "senior",
    "snr",
    "sr",
    "lead",
    "principal",
)
FILLER_WORDS = (
    "urgent",
    "hiring",
    "full time",
    "part time",
    "parttime",
    "temp",
    "temporary",
    "freelance",
    "flexible",
    "intern",
    "internship",
    "n/a",
    "na",
    "nan",
    "null",
)

# Words may contain symbols, as in 'r&d', 'ui/ux' and 'c++'.
_WORD = r"\p{L}++(?:[&/]\p{L}++)*+[+#]*+"
_PLAIN_TITLE = rf"^ *+(?:{_WORD}[ -]*+)++\z"


def assign_occupations(postings: DataFrame, min_support: int = 2) -> DataFrame:
    """Populate `occupationid` and add `occupation` and `seniority` columns based on the title.

    The id is a hash of the occupation name, so it is stable across runs. All three are nullable.

    Args:
        min_support: Minimum number of postings that use a phrase as their whole title or as
            its last word.
    """
    title = lower(TITLE)
    normalized = postings.withColumn("bare_title", _normalize_title(title))
    plain_title_count = count_if(col(TITLE).rlike(_PLAIN_TITLE)).alias("plain_uses")
    titles = checkpoint(normalized.groupBy("bare_title").agg(plain_title_count))

    vocabulary = checkpoint(_build_vocabulary(titles, min_support))
    # Prefer multi-word occupations over single words, then higher support.
    match_rank = struct(col("occupation").contains(" "), "support", "occupation")
    best_matches = checkpoint(
        splittable_join(_phrases(titles, vocabulary), vocabulary, ["occupation"])
        .groupBy("title_key")
        .agg(max_by("occupation", match_rank).alias("occupation"))
    )

    normalized = normalized.withColumn("title_key", fingerprint("bare_title"))
    seniority = regexp_extract(title, rf"\b(?:{any_of_pattern(SENIORITY_WORDS)})\b", 0)
    return (
        splittable_join(
            normalized, broadcast_if_small(best_matches), ["title_key"], "left"
        )
        .withColumn("occupationid", lpad(F.hex(_hash_or_null("occupation")), 16, "0"))
        .withColumn("seniority", nullif(seniority, lit("")))
        .drop("bare_title", "title_key")
    )


def occupation_salaries(
    postings: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Return the posting count and the quartiles of plausible salaries for each occupation."""
    keys = ["occupationid", "occupation"]
    salary = when(is_plausible(rules), col(SALARY)).alias(SALARY)
    counts = checkpoint(
        count_by(postings.filter(col("occupation").isNotNull()), *keys, salary)
    )
    return describe(counts, keys, SALARY, list(QUARTILES)).select(
        *keys,
        col("row_count").alias("postings"),
        "q1",
        *salary_stat_columns("median"),
        "q3",
    )


def _normalize_title(title: Column) -> Column:
    """Join the title's words with single spaces, removing seniority and filler words."""
    words = array_join(regexp_extract_all(title, lit(_WORD), 0), " ")
    # Keep a trailing seniority word because it names the job itself, as in 'team lead'.
    seniority = any_of_pattern(SENIORITY_WORDS)
    filler = any_of_pattern(FILLER_WORDS)
    return trim(
        regexp_replace(words, f"(?<![^ ])(?:(?:{seniority}) |(?:{filler})(?: |$))", "")
    )


def _phrases(titles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each title's words, plus its n-grams that match an occupation's prefix and length.

    Looking up lengths by two-word prefix avoids generating every n-gram of a long title.
    """
    words = split("bare_title", " ").alias("words")
    tokenized = titles.select(fingerprint("bare_title").alias("title_key"), words)
    prefix_lengths = vocabulary.select(
        substring_index("occupation", " ", 2).alias("opening"),
        size(split("occupation", " ")).alias("length"),
    )

    def build_ngram(length: Column | int) -> Column:
        return array_join(F.slice("words", col("start"), length), " ")

    positions = tokenized.withColumn("start", explode(sequence(lit(1), size("words"))))
    bigrams = positions.select("title_key", "start", build_ngram(2).alias("opening"))
    candidates = splittable_join(
        bigrams, prefix_lengths.filter(col("length") > 1).distinct(), ["opening"]
    )
    ngrams = candidates.join(tokenized, "title_key").select(
        "title_key", build_ngram(col("length"))
    )
    return tokenized.select("title_key", explode("words").alias("occupation")).union(
        ngrams
    )


def _build_vocabulary(titles: DataFrame, min_support: int) -> DataFrame:
    """Return the plain titles and their last words that have at least `min_support` postings."""
    title = col("bare_title")
    candidates = array_distinct(array(title, substring_index(title, " ", -1)))
    return (
        titles.filter((title != "") & (col("plain_uses") > 0))
        .select(explode(candidates).alias("occupation"), "plain_uses")
        .groupBy("occupation")
        .agg(F.sum("plain_uses").alias("support"))
        .filter(col("support") >= min_support)
    )


def _hash_or_null(col_name: str) -> Column:
    return when(col(col_name).isNotNull(), xxhash64(col_name))
