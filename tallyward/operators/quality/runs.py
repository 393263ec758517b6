"""Reports on serving table runs, mainly the latest two. A run is identified by its ``feature_created_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    element_at,
    expr,
    lit,
    struct,
)

from tallyward.operators.numbering import get_top_n_rows

# Report labels for the latest and previous runs.
RUN_LABELS = ("Latest incremental run", "Previous incremental run")


def _get_latest_runs(store: DataFrame) -> DataFrame:
    runs = store.selectExpr("feature_created_at AS run_ts").distinct()
    return get_top_n_rows(runs, [desc("run_ts")], len(RUN_LABELS), "run_rank")


def _filter_to_latest_runs(store: DataFrame) -> DataFrame:
    """Keep only rows from the latest two runs. The broadcast side has at most two rows."""
    return store.withColumnRenamed("feature_created_at", "run_ts").join(
        broadcast(_get_latest_runs(store)), "run_ts"
    )


def summarise_runs(store: DataFrame) -> DataFrame:
    """Summarise the rows, customers and feature dates written by each of the latest two runs."""
    return (
        _filter_to_latest_runs(store)
        .groupBy("run_rank", "run_ts")
        .agg(
            count("*").alias("rows_touched"),
            count_distinct("customer_id").alias("customers_touched"),
            F.min("feature_date").alias("min_feature_date"),
            F.max("feature_date").alias("max_feature_date"),
            count_distinct("feature_date").alias("affected_days"),
        )
    )


def compare_runs(store: DataFrame) -> DataFrame:
    """Return one row with the change in counts from the previous run to the latest; empty if there is only one run."""
    run_stats = struct("run_ts", "rows_touched", "customers_touched")
    run_pair = summarise_runs(store).agg(
        F.max(run_stats).alias("latest"), F.min(run_stats).alias("previous")
    )
    deltas = {
        metric: f"(latest.{metric}_touched - previous.{metric}_touched)"
        for metric in ("rows", "customers")
    }
    return run_pair.filter("latest.run_ts > previous.run_ts").selectExpr(
        "latest.run_ts AS latest_run_ts",
        "previous.run_ts AS previous_run_ts",
        *(f"{delta} AS {metric}_delta" for metric, delta in deltas.items()),
        *(
            f"try_divide(100 * {delta}, previous.{metric}_touched) AS {metric}_change_pct"
            for metric, delta in deltas.items()
        ),
    )


def summarise_runs_by_day(store: DataFrame) -> DataFrame:
    """Count the rows and customers written per feature date by each of the latest two runs."""
    label = element_at(lit(list(RUN_LABELS)), col("run_rank"))
    return (
        _filter_to_latest_runs(store)
        .groupBy("run_rank", "feature_date")
        .agg(
            count("*").alias("rows_touched"),
            count_distinct("customer_id").alias("customers_touched"),
        )
        .select(
            label.alias("run_label"),
            "feature_date",
            "rows_touched",
            "customers_touched",
        )
    )


def compare_runs_by_day(store: DataFrame) -> DataFrame:
    """Compare the row counts of the latest two runs per feature date; empty if there is only one run."""
    return (
        _filter_to_latest_runs(store)
        .groupBy("feature_date")
        .agg(
            expr("count_if(run_rank = 1) AS latest_rows"),
            expr("count_if(run_rank = 2) AS previous_rows"),
        )
        .selectExpr(
            "*",
            "latest_rows - previous_rows AS net_change",
            "sum(previous_rows) OVER () AS previous_total",
        )
        .filter("previous_total > 0")
        .drop("previous_total")
    )


def find_largest_changes(store: DataFrame, limit: int = 10) -> DataFrame:
    """Return the feature dates with the largest absolute row count change between the latest two runs."""
    sort_cols = [F.abs("net_change").desc(), asc("feature_date")]
    ranked = get_top_n_rows(compare_runs_by_day(store), sort_cols, limit, "change_rank")
    return ranked.select("change_rank", "feature_date", "net_change")


def freshness(store: DataFrame) -> DataFrame:
    """Return the row count, run count and oldest and newest run timestamps for each feature date."""
    return store.groupBy("feature_date").agg(
        count("*").alias("row_count"),
        count_distinct("feature_created_at").alias("runs"),
        F.min("feature_created_at").alias("oldest_run_ts"),
        F.max("feature_created_at").alias("newest_run_ts"),
    )
