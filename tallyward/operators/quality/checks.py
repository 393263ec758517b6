"""Declarative data quality checks for each layer."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyward.schemas import FEATURE_KEY, LABEL, PAIR_KEY, PAYMENT_KEY, SILVER_KEY


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on a table: a unique, non-null ``key``, ``not_null`` columns and columns that must be ``absent``."""

    key: Sequence[str]
    not_null: Sequence[str] = ()
    absent: Sequence[str] = ()


LAYER_CHECKS = {
    "silver": TableConstraints(SILVER_KEY),
    "fact": TableConstraints(
        ["transaction_key"], not_null=[*PAYMENT_KEY, "feature_date"]
    ),
    "pairs": TableConstraints(PAIR_KEY),
    "features": TableConstraints(FEATURE_KEY),
    "store": TableConstraints(FEATURE_KEY, absent=[LABEL]),
}


class DataQualityError(RuntimeError):
    """Raised when a table violates its constraints."""


def run_checks(
    layers: Mapping[str, DataFrame],
    constraints: Mapping[str, TableConstraints] = LAYER_CHECKS,
) -> DataFrame:
    """Return one row per layer and check with its ``failures`` count. All checks run even if some fail."""
    return reduce(
        DataFrame.unionByName,
        (_check_layer(layer, df, constraints[layer]) for layer, df in layers.items()),
    )


def assert_checks_pass(
    layers: Mapping[str, DataFrame],
    constraints: Mapping[str, TableConstraints] = LAYER_CHECKS,
) -> None:
    """Raise ``DataQualityError`` if any check fails, listing every failed check."""
    failed_checks = run_checks(layers, constraints).filter("NOT passed").collect()
    if failed_checks:
        messages = (
            f"{row.layer}: {row.test_name}({row.subject}) failed {row.failures} times"
            for row in failed_checks
        )
        raise DataQualityError("; ".join(messages))


def _check_layer(layer: str, df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Run all checks for a layer in a single scan, grouped by the key."""
    key_counts = df.groupBy(*constraints.key).agg(
        count("*").alias("_rows"),
        *(
            count_if(isnull(name)).alias(f"_null_{name}")
            for name in constraints.not_null
        ),
    )
    row_count = col("_rows")
    columns = [name.lower() for name in df.columns]
    is_duplicate = reduce(operator.and_, map(isnotnull, constraints.key), row_count > 1)
    results = array(
        *(
            _build_check_result("not_null", name, F.sum(when(isnull(name), row_count)))
            for name in constraints.key
        ),
        *(
            _build_check_result("not_null", name, F.sum(f"_null_{name}"))
            for name in constraints.not_null
        ),
        _build_check_result("unique", "key", count_if(is_duplicate)),
        *(
            _build_check_result("absent", name, lit(columns.count(name)))
            for name in constraints.absent
        ),
    )
    report = key_counts.agg(results.alias("results")).select(
        lit(layer).alias("layer"), inline("results")
    )
    return report.withColumn("passed", col("failures") == 0)


def _build_check_result(check_name: str, subject: str, failures: Column) -> Column:
    result = struct(lit(check_name), lit(subject), coalesce(failures, lit(0)))
    return result.cast("struct<test_name string, subject string, failures bigint>")
