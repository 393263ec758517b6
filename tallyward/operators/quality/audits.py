"""Load audits: missing partitions, late-arriving data and reconciliation between layers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    lit,
    percentile,
    sequence,
    struct,
    to_date,
    unix_date,
    upper,
    weekday,
    when,
)

from tallyward.functions.parsing import parse_time
from tallyward.functions.text import strip
from tallyward.operators.cleaning import (
    ColumnMapping,
    build_cleaning_metrics,
    deduplicate_and_classify,
)
from tallyward.operators.facts import is_valid_row, last_day
from tallyward.operators.features import LONGEST_WINDOW, compute_features
from tallyward.operators.records import parse_header, split_fields
from tallyward.operators.repair import to_silver_columns
from tallyward.schemas import (
    FEATURE_KEY,
    LOAD_SUCCEEDED,
    PAIR_KEY,
    PAYMENT_HEADER,
    SILVER_KEY,
)
from tallyward.sources.landing import (
    DAILY_FOLDER,
    is_payment_file,
    extract_load_folder,
    extract_subfolder,
)

# The (sender, amount) columns used to reconcile each layer with adjacent layers.
_CONTROL_COLUMNS = {
    "bronze": ("from_id", "amount_received"),
    "silver": ("account2", "amount_received"),
    "fact": ("customer_id", "amount"),
    "pairs": ("customer_id", "total_amount"),
    "features": ("customer_id", "tx_amount_sum_90d"),
    "store": ("customer_id", "tx_amount_sum_90d"),
}


def control_totals(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct sender count and total amount for each layer."""

    def compute_layer_totals(layer: str) -> DataFrame:
        sender_col, amount_col = _CONTROL_COLUMNS[layer]
        return layers[layer].select(
            lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            count_distinct(sender_col).alias("customer_count"),
            F.sum(amount_col).alias("amount_total"),
        )

    return reduce(DataFrame.union, map(compute_layer_totals, layers))


def find_pending_dates(
    manifest: DataFrame, files: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the dates in a range with no successful load, with their attempt and pending file counts."""
    calendar = manifest.sparkSession.range(1).select(
        explode(sequence(lit(start_date), lit(end_date))).alias("day")
    )
    attempts = manifest.groupBy("partition_date").agg(
        F.count("*").alias("attempts"),
        F.max("processed_at").alias("last_attempt_at"),
        bool_or(col("status") == LOAD_SUCCEEDED).alias("loaded"),
    )
    path = col("file_path")
    payment_files = files.select(path).distinct().filter(is_payment_file(path))
    file_counts = payment_files.groupBy(
        extract_subfolder(path, DAILY_FOLDER).alias("partition_date")
    ).count()
    return (
        calendar.selectExpr("day", "CAST(day AS string) AS partition_date")
        .join(attempts, "partition_date", "left")
        .filter("loaded IS NOT TRUE")
        .join(file_counts, "partition_date", "left")
        .selectExpr(
            "day AS partition_date",
            "coalesce(attempts, 0) AS attempts",
            "last_attempt_at",
            "coalesce(count, 0) AS waiting_files",
        )
    )


def compute_cleaning_metrics(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count the records that cleaning reads, drops (by reason) and keeps for each folder of payment files."""
    path = col("file_path")
    is_load_file = is_payment_file(path) & extract_load_folder(path).isNotNull()
    folder = extract_load_folder(path).alias("folder")
    columns = parse_header(PAYMENT_HEADER)
    classified = deduplicate_and_classify(
        split_fields(lines.filter(is_load_file), columns, folder), within=["folder"]
    )
    metrics = classified.groupBy("folder").agg(
        *build_cleaning_metrics(ColumnMapping.of(columns).time)
    )
    return (
        files.filter(is_load_file)
        .select(folder)
        .distinct()
        .join(metrics, "folder", "left")
        .fillna(0)
    )


def summarise_late_arrivals(
    silver: DataFrame, lookback_days: int = LONGEST_WINDOW
) -> DataFrame:
    """Summarise arrival delays per load date, including the number of rows a lookback refresh would miss."""
    daily_counts = (
        silver.filter("tx_time IS NOT NULL")
        .groupBy(
            to_date("ingested_at").alias("load_date"),
            to_date("tx_time").alias("paid_on"),
        )
        .count()
    )
    # One row per load date and payment date, so a single window partition is small.
    prior_loads_window = Window.orderBy(unix_date("load_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        daily_counts.withColumn(
            "bound", date_sub(F.max("paid_on").over(prior_loads_window), lookback_days)
        )
        .groupBy("load_date")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(datediff(load_date, paid_on) > 1, count, 0)) AS late_rows"),
            expr("CAST(max(datediff(load_date, paid_on)) AS bigint) AS max_delay_days"),
            expr("count(*) AS days_touched"),
            expr("sum(IF(paid_on < bound, count, 0)) AS beyond_lookback_rows"),
        )
    )


def compare_volume_to_baseline(
    facts: DataFrame, expected_until: date, weeks: int = 4, factor: float = 1.5
) -> DataFrame:
    """Compare each day's payment count with the median for the same weekday over the preceding ``weeks``.

    A day is ``low`` or ``high`` if it deviates by more than ``factor``; the status is null in the first week. Days
    with no payments are included up to ``expected_until``, since they are the clearest sign of a missing delivery.
    """
    daily_counts = facts.groupBy("feature_date").count()
    # One row per day, so a single window partition is small.
    next_date = lead("feature_date").over(Window.orderBy("feature_date"))
    gap_end = coalesce(
        date_sub(next_date, 1), greatest("feature_date", lit(expected_until))
    )
    calendar = (
        daily_counts.withColumn("gap_end", gap_end)
        .withColumn("day", explode(sequence("feature_date", "gap_end")))
        .selectExpr(
            "day AS feature_date", "IF(day = feature_date, count, 0) AS tx_count"
        )
    )
    baseline_window = (
        Window.partitionBy(weekday("feature_date"))
        .orderBy("feature_date")
        .rowsBetween(-weeks, -1)
    )
    count = col("tx_count")
    baseline = col("usual_count")
    status = (
        when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .when(baseline >= 0, "normal")
    )
    return calendar.withColumn(
        "usual_count", percentile(count, 0.5).over(baseline_window)
    ).withColumn("volume", status)


def id_variants(facts: DataFrame) -> DataFrame:
    """Find account IDs that differ from a more frequent ID only in case or padding, which splits its features."""
    id_counts = (
        facts.select(explode(array(*PAIR_KEY)).alias("account_id"))
        .groupBy("account_id")
        .agg(F.count("*").alias("mentions"))
        .withColumn("plain", upper(strip("account_id")))
    )
    most_frequent = F.min(struct(-col("mentions"), "account_id", "mentions"))
    canonical_ids = id_counts.groupBy("plain").agg(
        most_frequent["account_id"].alias("usual_id"),
        most_frequent["mentions"].alias("usual_mentions"),
    )
    return (
        id_counts.join(canonical_ids, "plain")
        .filter("account_id != usual_id")
        .drop("plain")
    )


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the distinct payments per day that are in both layers, only in bronze or only in silver."""

    def select_payment_keys(df: DataFrame, is_bronze: bool) -> DataFrame:
        return df.filter(is_valid_row()).select(
            *SILVER_KEY, lit(is_bronze).alias("is_bronze")
        )

    return (
        select_payment_keys(to_silver_columns(bronze, parse_time), True)
        .unionByName(select_payment_keys(silver, False))
        .groupBy(*SILVER_KEY)
        .agg(
            expr("bool_or(is_bronze) AS in_bronze"),
            expr("bool_or(NOT is_bronze) AS in_silver"),
        )
        .groupBy(to_date("tx_time").alias("tx_date"))
        .agg(
            expr("count_if(in_bronze AND in_silver) AS in_both"),
            expr("count_if(NOT in_silver) AS bronze_only"),
            expr("count_if(NOT in_bronze) AS silver_only"),
        )
    )


def compare_with_rebuild(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count the rows per day of a full feature rebuild that are missing or different in the stored table."""

    def select_for_comparison(features: DataFrame, alias: str) -> DataFrame:
        counts_sql = "struct(tx_count_7d, tx_count_30d, tx_count_90d) AS counts"
        return features.selectExpr(
            *FEATURE_KEY,
            f"struct({counts_sql}, days_since_last_tx AS recency) AS {alias}",
        )

    return (
        select_for_comparison(rebuilt, "expected")
        .join(select_for_comparison(stored, "found"), list(FEATURE_KEY), "left")
        .groupBy("feature_date")
        .agg(
            expr("count(*) AS full_rows"),
            expr("count_if(found IS NULL) AS missing_rows"),
            expr("count_if(found.counts != expected.counts) AS wrong_count_rows"),
            expr(
                "count_if(found IS NOT NULL AND NOT found.recency <=> expected.recency) AS wrong_recency_rows"
            ),
        )
    )


def predict_lookback_errors(
    previous_facts: DataFrame, facts: DataFrame, lookback_days: int = LONGEST_WINDOW
) -> DataFrame:
    """Simulate a lookback refresh without writing it, and check the result with ``compare_with_rebuild``.

    ``previous_facts`` holds the facts the existing feature table was built from; ``facts`` holds the current ones.
    """
    max_date = last_day(previous_facts)
    in_lookback = (
        col("feature_date") >= max_date - timedelta(days=lookback_days)
        if max_date
        else lit(True)
    )
    simulated = compute_features(previous_facts.filter(~in_lookback)).unionByName(
        compute_features(facts.filter(in_lookback))
    )
    return compare_with_rebuild(simulated, compute_features(facts))
