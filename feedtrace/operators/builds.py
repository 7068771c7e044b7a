"""Model builder run results: one row per node and invocation, with duplicates if an invocation was loaded twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.arrays import distinct_non_null
from feedtrace.operators.groups import latest_per_key, number_streaks
from feedtrace.operators.models import dataset_nodes

RESULT_ORDER = ("finished_at", "invocation_id")


def deduplicate_results(results: DataFrame, *columns: str) -> DataFrame:
    """Select the invocation ID, node ID and given columns, and drop duplicate rows."""
    return results.select("invocation_id", "node_id", *columns).distinct()


def get_latest_results(results: DataFrame, *columns: str) -> DataFrame:
    """Return the latest result for each node, with the given columns."""
    return latest_per_key(
        results.select("node_id", *RESULT_ORDER, *columns), ["node_id"], RESULT_ORDER
    )


def summarize_runs(results: DataFrame) -> DataFrame:
    """Aggregate status counts, execution times and the latest status for each node that ran."""
    status = F.col("status")
    duration_ms = F.when(status != "skipped", F.col("execution_ms"))
    return (
        deduplicate_results(results, "status", "execution_ms", "finished_at")
        .groupBy("node_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(status == "success").alias("successes"),
            F.count_if(status == "error").alias("errors"),
            F.count_if(status == "skipped").alias("skips"),
            F.sum(duration_ms).alias("total_ms"),
            F.avg(duration_ms).alias("mean_ms"),
            F.max(duration_ms).alias("max_ms"),
            F.max_by(status, F.struct(*RESULT_ORDER)).alias("last_status"),
            F.max("finished_at").alias("last_finished_at"),
        )
    )


def model_performance(nodes: DataFrame, results: DataFrame) -> DataFrame:
    """Return run counts, outcomes and execution times for each model, including models that never ran."""
    return (
        nodes.filter("kind = 'model'")
        .select("node_id")
        .join(summarize_runs(results).drop("last_finished_at"), "node_id", "left")
        .fillna(0, ["runs", "successes", "errors", "skips"])
    )


def _filter_test_results(results: DataFrame) -> DataFrame:
    return results.filter(F.col("node_id").startswith("test."))


def test_outcomes(nodes: DataFrame, results: DataFrame) -> DataFrame:
    """Join each test result to its definition, with one row per tested node. Results of removed tests are kept."""
    tested_nodes = dataset_nodes(nodes).selectExpr(
        "node_id AS tested_node", "dataset_urn"
    )
    definitions = (
        _filter_test_results(nodes)
        .withColumn("tested_node", F.explode_outer(distinct_non_null("depends_on")))
        .join(tested_nodes, "tested_node", "left")
    )
    return (
        deduplicate_results(
            _filter_test_results(results), "status", "failures", "finished_at"
        )
        .join(definitions, "node_id", "left")
        .selectExpr(
            "invocation_id",
            "node_id AS test_id",
            "tested_node",
            "test_type",
            "test_column",
            "dataset_urn",
            "status",
            "failures",
            "finished_at",
        )
    )


def find_flaky_tests(results: DataFrame, min_flips: int = 2) -> DataFrame:
    """Find tests that switched between pass and fail at least ``min_flips`` times. Other statuses are ignored."""
    test_runs = deduplicate_results(
        _filter_test_results(results).filter("status IN ('pass', 'fail')"),
        "status",
        "finished_at",
    )
    outcomes = test_runs.selectExpr(
        "node_id", *RESULT_ORDER, "status = 'fail' AS failed"
    )
    streaks = (
        number_streaks(
            outcomes,
            ["node_id"],
            RESULT_ORDER,
            "failed",
            lambda previous, current: previous != current,
        )
        .groupBy("node_id", "streak_no")
        .agg(F.count("*").alias("runs"), F.count_if("failed").alias("fails"))
    )
    return (
        streaks.groupBy("node_id")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("fails").alias("fails"),
            (F.count("*") - 1).alias("flips"),
            F.max("fails").alias("longest_fail_streak"),
            F.when(F.max_by("fails", "streak_no") > 0, "fail")
            .otherwise("pass")
            .alias("last_status"),
        )
        .filter(F.col("flips") >= min_flips)
    )


def fit_build_time_model(nodes: DataFrame, results: DataFrame) -> DataFrame:
    """Fit ln(milliseconds) = intercept + slope * ln(bytes) by least squares per materialization, and report RMSE."""
    valid_results = results.filter(
        "status IN ('success', 'pass') AND execution_ms > 0 AND bytes_processed > 0"
    )
    samples = deduplicate_results(
        valid_results, "execution_ms", "bytes_processed"
    ).join(nodes.select("node_id", "materialization").dropna(), "node_id")
    log_ms = F.ln("execution_ms")
    log_bytes = F.ln("bytes_processed")
    residual_variance = F.var_pop(log_ms) - F.regr_slope(
        log_ms, log_bytes
    ) * F.covar_pop(log_ms, log_bytes)
    return (
        samples.groupBy("materialization")
        .agg(
            F.count("*").alias("samples"),
            F.regr_intercept(log_ms, log_bytes).alias("intercept"),
            F.regr_slope(log_ms, log_bytes).alias("slope"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
            (F.min("bytes_processed") < F.max("bytes_processed")).alias("sizes_vary"),
        )
        .filter("sizes_vary")
        .drop("sizes_vary")
    )
