"""Binary classifiers that predict which articles reach the front page and which task attempts fail.

Each is a logistic regression over hashed features, trained on rows before a cutoff time and used to score the rest.
The output includes the actual labels for evaluation. ``fit_params`` is passed to :func:`train_and_score`.
"""

import warnings
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.conventions import FRONTPAGE_TABLE, NEWEST_TABLE
from feedtrace.functions.arrays import or_empty
from feedtrace.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR
from feedtrace.functions.urls import extract_host
from feedtrace.operators.article_analytics import LOAD_ORDER, filter_table_items
from feedtrace.operators.dags import dag_tasks
from feedtrace.operators.groups import earliest_per_key, join_summary
from feedtrace.operators.runs import TASK_KEY, run_instances
from feedtrace.runtime import checkpoint, collect_aggregates

# Dimension of the hashed feature space. Increase it if the number of distinct terms is much larger.
NUM_FEATURES = 1 << 16
MAX_ITERATIONS = 300

# Precision of the Gaussian prior on each weight (L2 regularization). Shrinks the weights of rare features toward zero.
PRIOR_PRECISION = 2.0


def predict_frontpage(
    raw_items: DataFrame, train_before: datetime, **fit_params: int
) -> DataFrame:
    """Predict each holdout article's probability of reaching the front page from its title, author, host and hour."""
    newest_items = filter_table_items(raw_items, NEWEST_TABLE).select(
        "guid", *LOAD_ORDER, "title", "author", "link"
    )
    frontpage_guids = (
        filter_table_items(raw_items, FRONTPAGE_TABLE)
        .selectExpr("guid", "true AS featured")
        .distinct()
    )
    title_tokens = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), 0)
    features = _categorical_terms(
        author=F.col("author"),
        host=extract_host("link"),
        hour=_hour_of_day("extracted_at"),
    )
    articles = (
        earliest_per_key(newest_items, ["guid"], LOAD_ORDER)
        .join(frontpage_guids, "guid", "left")
        .select(
            F.col("guid").alias("url"),
            F.isnotnull("featured").alias("reached_frontpage"),
            (F.col("extracted_at") < F.lit(train_before)).alias("is_past"),
            F.concat(or_empty(title_tokens), features).alias("terms"),
        )
    )
    return train_and_score(articles, "reached_frontpage", **fit_params)


def predict_task_failures(
    events: DataFrame, dags: DataFrame, train_before: datetime, **fit_params: int
) -> DataFrame:
    """Predict the failure probability of each holdout first attempt from its DAG, task, task type and hour of day."""
    task_types = (
        dag_tasks(dags).groupBy(*TASK_KEY).agg(F.min("task_type").alias("task_type"))
    )
    finished = run_instances(
        events.filter("task_id IS NOT NULL AND try_number = 1")
    ).dropna(subset=["duration_ms"])
    features = _categorical_terms(
        dag=F.col("dag_id"),
        task=F.col("task_id"),
        dag_task=F.concat_ws("/", *TASK_KEY),
        type=F.col("task_type"),
        hour=_hour_of_day("started_at"),
    )
    attempts = join_summary(finished, task_types, TASK_KEY, "left").select(
        "dag_id",
        "run_id",
        "task_id",
        (F.col("status") == "failed").alias("failed"),
        (F.col("started_at") < F.lit(train_before)).alias("is_past"),
        features.alias("terms"),
    )
    return train_and_score(attempts, "failed", **fit_params)


def train_and_score(
    rows: DataFrame,
    label_col: str,
    num_features: int = NUM_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on the ``is_past`` rows to predict ``label_col`` from ``terms``, and return the rest with a ``score``.

    Terms are hashed into ``num_features`` features regardless of the row count. Warns if training has not converged
    after ``max_iterations``. If the training set does not contain both classes, no model is fitted and every score
    is the Laplace-smoothed base rate.
    """
    rows = checkpoint(rows)
    train_df = rows.filter("is_past")
    holdout_df = rows.filter("NOT is_past")
    counts = collect_aggregates(
        train_df, rows=F.count("*"), positives=F.count_if(label_col)
    )
    output_columns = [
        column for column in rows.columns if column not in ("is_past", "terms")
    ]
    if counts["positives"] in (0, counts["rows"]):
        return holdout_df.select(
            *output_columns,
            F.lit((counts["positives"] + 1) / (counts["rows"] + 2)).alias("score"),
        )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    classifier = LogisticRegression(
        regParam=PRIOR_PRECISION / counts["rows"],
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = Pipeline(stages=[hashing_tf, classifier]).fit(
        train_df.withColumn("label", F.col(label_col).cast("double"))
    )
    if model.stages[-1].summary.totalIterations >= max_iterations:
        warnings.warn(
            f"The model of {label_col} had not converged after {max_iterations} iterations.",
            stacklevel=2,
        )
    return model.transform(holdout_df).select(
        *output_columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def _categorical_terms(**features: Column) -> Column:
    return F.array_compact(
        F.array(
            *(F.concat(F.lit(f"{name}="), value) for name, value in features.items())
        )
    )


def _hour_of_day(timestamp_col: str) -> Column:
    return F.floor(
        F.pmod(F.unix_seconds(timestamp_col), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("string")
