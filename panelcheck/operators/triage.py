"""Scoring exception flags with analyst verdicts.

Analysts judge a sample of company-quarters under a rule as real data errors
or genuine business events.  A logistic regression over the rule label and
the company-quarter's measures (growth and EPS deviation, on a log scale)
learns which flags tend to be data errors and scores every flag of the
report, so reviewers can start with the likeliest errors.  Features are
computed for every company-quarter of the panel, so reviews of keys that no
rule flagged still train the model.  Training and scoring are Spark ML
stages, distributed like any other DataFrame job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from panelcheck.functions.numeric import is_missing
from panelcheck.operators.rules import eps_columns, eps_diff_column, flag_details, series_columns
from panelcheck.operators.series import DEFAULT_ORDER
from panelcheck.schema import REQUIRED_FIELDS
from panelcheck.sources.storage import with_row_sequence

KEYS = ["ticker", "quarter", "exception_type"]
FEATURE_COLUMNS = ["_type_vec", "_log_yoy", "_log_eps_diff", "_missing", "_copies"]


def _finite(c):
    return c.isNotNull() & (F.abs(c) != F.lit(float("inf")))


def key_features(panel: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Per (ticker, quarter): largest growth magnitude, largest EPS deviation, missing fields and copies.

    Growth is computed over rows with a ticker only (it is undefined without
    one), so rows without a ticker never share one window partition.
    """
    keyed = series_columns(panel, order_by=order_by).select(*panel.columns, "revenue_yoy")
    unkeyed = panel.filter(F.col("ticker").isNull()).withColumn("revenue_yoy", F.lit(None).cast("double"))
    g = keyed.unionByName(unkeyed).withColumns(eps_columns()).withColumn("eps_diff_pct", eps_diff_column())
    yoy = F.abs(F.col("revenue_yoy"))
    eps = F.col("eps_diff_pct")
    missing = sum(is_missing(f).cast("double") for f in REQUIRED_FIELDS)
    g = g.select(
        "ticker",
        "quarter",
        F.when(_finite(yoy), F.log1p(yoy)).otherwise(F.lit(0.0)).alias("_ly"),
        F.when(_finite(eps), F.log1p(eps)).otherwise(F.when(eps.isNotNull(), F.lit(20.0)).otherwise(F.lit(0.0))).alias("_le"),
        missing.alias("_m"),
    )
    return g.groupBy("ticker", "quarter").agg(
        F.max("_ly").alias("_log_yoy"),
        F.max("_le").alias("_log_eps_diff"),
        F.max("_m").alias("_missing"),
        F.count(F.lit(1)).cast("double").alias("_copies"),
    )


def review_labels(reviews: DataFrame) -> DataFrame:
    """The latest verdict per reviewed (ticker, quarter, exception_type) as a 0/1 label."""
    latest = reviews.groupBy(*KEYS).agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))
    return latest.withColumn("label", (F.col("verdict") == "data_error").cast("double"))


def triage_pipeline(reg_param: float = 0.1) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="exception_type", outputCol="_type_idx", handleInvalid="keep"),
            OneHotEncoder(inputCol="_type_idx", outputCol="_type_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    )


def _with_features(rows: DataFrame, features: DataFrame) -> DataFrame:
    keyed = features.withColumnsRenamed({"ticker": "_ticker", "quarter": "_quarter"})
    same_key = rows["ticker"].eqNullSafe(keyed["_ticker"]) & rows["quarter"].eqNullSafe(keyed["_quarter"])
    joined = rows.join(keyed, same_key, "left").drop("_ticker", "_quarter")
    return joined.fillna(0.0, ["_log_yoy", "_log_eps_diff", "_missing", "_copies"])


def fit_and_score(flags: DataFrame, labels: DataFrame, features: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Trains on the reviewed keys and scores every flag with p_data_error (NULL when nothing is reviewed)."""
    rows = _with_features(flags.join(labels.select(*KEYS, "verdict"), KEYS, "left"), features)
    if labels.limit(1).count() == 0:
        return rows.withColumn("p_data_error", F.lit(None).cast("double"))
    model = triage_pipeline(reg_param).fit(_with_features(labels, features))
    return model.transform(rows).withColumn("p_data_error", vector_to_array("probability")[1])


def flag_triage_model(panel: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every flag of the panel's report with its verdict (when reviewed) and its modelled chance of being a data error."""
    out = fit_and_score(flag_details(panel), review_labels(reviews), key_features(panel))
    return out.select("line_no", "ticker", "quarter", "exception_type", "reason", "verdict", "p_data_error")


def flag_review_queue(panel: DataFrame, verdicts: DataFrame, as_of: Column, capacity: int = 50) -> DataFrame:
    """The flags not yet reviewed, likeliest data errors first, spread over days of ``capacity`` reviews each.

    Only verdicts before ``as_of`` are learned from and count as reviews.
    Reviewed flags stay in the result without a rank.  The rank is counted per
    sorted range and added up, so no task sees the whole queue.
    """
    labels = review_labels(verdicts.filter(F.col("reviewed_at") < as_of))
    flags = fit_and_score(flag_details(panel), labels, key_features(panel))
    flags = flags.withColumn("reviewed", F.col("verdict").isNotNull())
    flags = flags.select("line_no", "ticker", "quarter", "exception_type", "reason", "reviewed", "p_data_error").checkpoint()
    if flags.filter("reviewed").isEmpty():
        flags = flags.withColumn("p_data_error", F.lit(None).cast("double"))
    order = [F.desc("p_data_error"), F.asc("line_no"), F.asc("exception_type")]
    queue = with_row_sequence(flags.filter("NOT reviewed"), order, "queue_rank")
    queue = queue.withColumn("review_day", F.ceil(F.col("queue_rank") / F.lit(capacity)).cast("bigint"))
    return queue.unionByName(flags.filter("reviewed"), allowMissingColumns=True)
