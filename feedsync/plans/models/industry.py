"""Predict industry codes from titles with a decision list (Yarowsky, ACL 1994).

Usually only one or two words of a title identify the purchase, so it is classified by its
highest-confidence unigram or bigram. The model is a table with one rule per term. It grows
with the vocabulary, so it stays distributed and is applied by a join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_union,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    struct,
    transform,
)

from feedsync.functions.notices import industry, has_solicitation_number
from feedsync.functions.text import words
from feedsync.operators.dedup import descending, keep_first
from feedsync.operators.joins import lookup_join
from feedsync.session import materialize
from feedsync.sources.tables import read_table

# Pseudo-count of negative examples per term, so a rare term cannot outrank a well-supported one.
_SMOOTHING = 4


def _extract_terms() -> Column:
    """Explode a title into distinct unigrams and bigrams, plus an empty fallback term.

    The rule for the empty term predicts the most frequent code.
    """
    tokens = col("words")
    bigrams = transform(
        tokens, lambda word, i: concat(word, lit(" "), get(tokens, i + 1))
    )
    terms = array_union(tokens, array_compact(bigrams))
    return explode(array_append(terms, "")).alias("term")


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn each ``term``'s most likely code and confidence from ``title`` and ``code`` rows."""
    counts = (
        examples.withColumn("words", words("title"))
        .select(_extract_terms(), "code")
        .groupBy("term", "code")
        .agg(count("*").alias("hits"))
    )
    top_codes = keep_first(
        counts, ["term"], [descending("hits"), "code"], F.sum("hits").alias("seen")
    )
    confidence = col("hits") / (col("seen") + _SMOOTHING)
    return top_codes.select("term", "code", confidence.alias("confidence"))


def apply_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace each row's ``title`` with its ``predicted_code``. The other columns form the key."""
    keys = df.drop("title").columns
    terms = df.withColumn("words", words("title")).select(*keys, _extract_terms())
    top_code = F.max(struct("confidence", "code"))["code"]
    return (
        lookup_join(terms, rules, ["term"])
        .groupBy(*keys)
        .agg(top_code.alias("predicted_code"))
    )


def predict_codes(notices: DataFrame, train_before: date) -> DataFrame:
    """Train on labelled notices posted before ``train_before`` and predict codes for the rest.

    Only the first notice of each solicitation is used.
    """
    order_by = ["posted_day", "landing_id"]
    keyed_notices = notices.filter(has_solicitation_number()).select(
        "solicitation_number", *order_by, "title", industry().alias("known_code")
    )
    first_notices = materialize(
        keep_first(keyed_notices, ["solicitation_number"], order_by)
    )
    is_training = col("known_code").isNotNull() & (col("posted_day") < train_before)
    rules = learn_rules(
        first_notices.filter(is_training).withColumnRenamed("known_code", "code")
    )
    to_predict = first_notices.filter(~is_training).select(
        "solicitation_number", "known_code", "title"
    )
    return apply_rules(to_predict, rules)


def predict_industry_code(
    spark: SparkSession, data_dir: str, train_before: date = date(2020, 11, 1)
) -> DataFrame:
    """Predict industry codes, so that procurements without a valid code can also be targeted."""
    return predict_codes(read_table(spark, data_dir, "notices"), train_before)
