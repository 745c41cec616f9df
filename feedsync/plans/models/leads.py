"""Predict whether an early-stage notice converts to a solicitation, using logistic regression."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    substring,
    when,
)

from feedsync.functions.notices import has_solicitation_number, sector
from feedsync.operators.calendar import latest_day
from feedsync.operators.dedup import keep_first
from feedsync.plans.models.fitting import MAX_ITERATIONS, log_convergence
from feedsync.schemas import EARLY_PTYPES, SOLICITING_PTYPES
from feedsync.session import materialize
from feedsync.sources.tables import read_table

_FEATURES = ["ptype", "department", "sector", "product_group"]
# Feature hashing keeps the model size fixed regardless of the number of agencies.
_HASH_SIZE = 1 << 12
# L2 regularization strength, expressed in training rows.
_PRIOR_ROWS = 2


def label_early_leads(notices: DataFrame, horizon_days: int) -> DataFrame:
    """Return features and a ``converted`` label per solicitation that starts with an early notice.

    ``converted`` is null until the full horizon has elapsed, even if the lead has already
    converted. Otherwise the most recent leads would only contribute positive labels.
    """
    order_by = ["posted_day", "landing_id"]
    keyed_notices = notices.filter(has_solicitation_number()).select(
        "solicitation_number",
        *order_by,
        "ptype",
        "department",
        "naics_code",
        "classification_code"
    )
    solicited_day = F.min(when(col("ptype").isin(SOLICITING_PTYPES), col("posted_day")))
    first_notices = keep_first(
        keyed_notices,
        ["solicitation_number"],
        order_by,
        solicited_day.alias("solicited"),
    )
    within_horizon = coalesce(
        datediff("solicited", "posted_day") <= horizon_days, lit(False)
    )
    horizon_elapsed = datediff(latest_day(notices), "posted_day") >= horizon_days
    return first_notices.filter(col("ptype").isin(EARLY_PTYPES)).select(
        "solicitation_number",
        col("posted_day").alias("first_day"),
        when(horizon_elapsed, within_horizon).alias("converted"),
        "ptype",
        "department",
        sector().alias("sector"),
        substring("classification_code", 1, 1).alias("product_group"),
    )


def score_leads(
    notices: DataFrame, train_before: date, horizon_days: int = 30
) -> DataFrame:
    """Train on labelled leads before ``train_before`` and ``score`` the leads from that day on."""
    leads = materialize(label_early_leads(notices, horizon_days))
    is_before_cutoff = col("first_day") < train_before
    examples = leads.filter(is_before_cutoff & col("converted").isNotNull())
    row_count, positive_count = examples.agg(count("*"), count_if("converted")).first()
    new_leads = leads.filter(~is_before_cutoff)
    if 0 < positive_count < row_count:
        hasher = FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_SIZE
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_ROWS / row_count,
            standardization=False,
            tol=1e-3,
            maxIter=MAX_ITERATIONS,
        )
        # Aggregate identical examples into one weighted row to keep iterations fast at any scale.
        label = col("converted").cast("double").alias("label")
        weighted_examples = examples.groupBy(*_FEATURES, label).count()
        model = Pipeline(stages=[hasher, regression]).fit(weighted_examples)
        log_convergence("the lead model", model.stages[-1].summary.totalIterations)
        new_leads = model.transform(new_leads)
        score = vector_to_array("probability")[1]
    else:
        # With fewer than two classes there is nothing to fit; fall back to the smoothed base rate.
        score = lit((positive_count + 1) / (row_count + 2))
    return new_leads.select(
        "solicitation_number", "first_day", "converted", score.alias("score")
    )


def score_early_leads(
    spark: SparkSession, data_dir: str, train_before: date = date(2020, 10, 1)
) -> DataFrame:
    """Score early notices for outreach by the probability of a solicitation within 30 days."""
    return score_leads(read_table(spark, data_dir, "notices"), train_before)
