"""Rolling payment-level statistics, specified by aggregate and window length.

Window functions never run over individual payments. Payments are pre-aggregated by day, and these partial
aggregates are combined into the exact statistic for any date range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    expr,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyward.functions.numeric import normalize_stddev
from tallyward.functions.windows import (
    entity_day_window,
    days_since_previous,
    next_active_day,
    rolling,
    trailing_days_window,
)
from tallyward.schemas import FEATURE_KEY, PAIR_KEY

AGGREGATES = ("count", "sum", "min", "max", "mean", "std", "distinct")


@dataclass(frozen=True)
class RollingSpec:
    """Defines feature ``name`` as an aggregate of the non-null values of ``column`` over ``days`` calendar days."""

    name: str
    aggregate: str
    column: str
    days: int

    def __post_init__(self):
        if self.aggregate not in AGGREGATES:
            raise ValueError(
                f"{self.name}: the aggregate must be one of {AGGREGATES}, not {self.aggregate!r}"
            )
        if self.days < 1:
            raise ValueError(f"{self.name}: a window needs at least one day")


def compute_rolling_features(
    df: DataFrame,
    specs: Sequence[RollingSpec],
    entity_col: str = "customer_id",
    date_col: str = "feature_date",
) -> DataFrame:
    """Return one row per entity and date in ``df``, with one feature column per spec."""
    df = df.filter(col(entity_col).isNotNull() & col(date_col).isNotNull())
    distinct_specs = [spec for spec in specs if spec.aggregate == "distinct"]
    numeric_specs = [spec for spec in specs if spec.aggregate != "distinct"]
    if not distinct_specs:
        features = _compute_numeric_features(df, numeric_specs, entity_col, date_col)
    elif not numeric_specs:
        features = _compute_distinct_counts(df, distinct_specs, entity_col, date_col)
    else:
        counts = _compute_distinct_counts(df, distinct_specs, entity_col, date_col)
        features = _compute_numeric_features(
            df, numeric_specs, entity_col, date_col
        ).join(counts, [entity_col, date_col])
    return features.select(entity_col, date_col, *(spec.name for spec in specs))


def _compute_numeric_features(
    df: DataFrame, specs: Sequence[RollingSpec], entity_col: str, date_col: str
) -> DataFrame:
    agg_funcs = {
        "count": F.count,
        "sum": F.sum,
        "min": F.min,
        "max": F.max,
        "variance": var_pop,
    }
    dependencies = {"mean": ("count", "sum"), "std": tuple(agg_funcs)}
    required_stats = sorted(
        {
            (spec.column, stat)
            for spec in specs
            for stat in dependencies.get(spec.aggregate, [spec.aggregate])
        }
    )
    daily = df.groupBy(entity_col, date_col).agg(
        *(
            agg_funcs[stat](name).alias(f"_{name}_{stat}")
            for name, stat in required_stats
        )
    )
    return daily.withColumns(
        {
            spec.name: _combine_daily_aggregates(
                spec, trailing_days_window(spec.days, entity_col, date_col)
            )
            for spec in specs
        }
    )


def _combine_daily_aggregates(spec: RollingSpec, window: WindowSpec) -> Column:
    """Combine the daily partial aggregates in ``window`` into the spec's statistic."""

    def aggregate_over_window(stat: str) -> Column:
        return (
            {"min": F.min, "max": F.max}
            .get(stat, F.sum)(f"_{spec.column}_{stat}")
            .over(window)
        )

    if spec.aggregate not in ("mean", "std"):
        return aggregate_over_window(spec.aggregate)
    count = aggregate_over_window("count")
    mean = try_divide(aggregate_over_window("sum"), count)
    if spec.aggregate == "mean":
        return mean

    # A running sum of squares suffers catastrophic cancellation for large, similar amounts. Sum the within-day
    # and between-day squared deviations instead; the collected list has at most one entry per day.
    def add_squared_deviations(acc: Column, day_stats: Column) -> Column:
        delta = try_divide(day_stats["sum"], day_stats["count"]) - mean
        return acc + coalesce(
            day_stats["count"] * (day_stats["variance"] + delta * delta), lit(0.0)
        )

    stat_columns = [
        col(f"_{spec.column}_{stat}").alias(stat)
        for stat in ("count", "sum", "variance")
    ]
    sum_squared_deviations = F.aggregate(
        collect_list(struct(*stat_columns)).over(window),
        lit(0.0),
        add_squared_deviations,
    )
    return normalize_stddev(
        sqrt(try_divide(sum_squared_deviations, count - 1)),
        count,
        aggregate_over_window("min"),
        aggregate_over_window("max"),
    )


def _compute_distinct_counts(
    df: DataFrame, specs: Sequence[RollingSpec], entity_col: str, date_col: str
) -> DataFrame:
    """Compute exact rolling distinct counts without collecting the values into a set.

    A value enters an N-day window (+1) when it occurs and was absent for the previous N - 1 days. It exits (-1)
    N days after an occurrence unless it recurs before then. The cumulative sum of these events is the distinct
    count. Both window specs used here have at most one row per day in each partition.
    """
    columns = sorted({spec.column for spec in specs})
    values = posexplode(
        array(*(col(column).cast("string") for column in columns))
    ).alias("_column", "_value")
    value_key = [entity_col, "_column", "_value"]
    occurrences = (
        df.select(entity_col, date_col, values)
        .distinct()
        .withColumns(
            {
                "_gap_before": days_since_previous(value_key, date_col),
                "_gap_after": datediff(next_active_day(value_key, date_col), date_col),
            }
        )
    )

    def flag_boundary(spec: RollingSpec, gap_col: str) -> Column:
        """Return 1 for a non-null value of the spec's column if ``gap_col`` is null or at least the window length."""
        matches_spec = f"_column = {columns.index(spec.column)} AND _value IS NOT NULL"
        return expr(
            f"int({matches_spec} AND ({gap_col} IS NULL OR {gap_col} >= {spec.days}))"
        )

    def build_event(offset_days: int, deltas: Mapping[RollingSpec, Column]) -> Column:
        delta_columns = (deltas.get(spec, lit(0)).alias(spec.name) for spec in specs)
        return struct(
            date_add(date_col, offset_days).alias(date_col),
            lit(offset_days == 0).alias("_active"),
            *delta_columns,
        )

    entry_event = build_event(
        0, {spec: flag_boundary(spec, "_gap_before") for spec in specs}
    )
    exit_events = [
        build_event(
            days,
            {
                spec: -flag_boundary(spec, "_gap_after")
                for spec in specs
                if spec.days == days
            },
        )
        for days in sorted({spec.days for spec in specs})
    ]
    events = occurrences.select(entity_col, inline(array(entry_event, *exit_events)))
    relevant_events = events.filter(
        " OR ".join(["_active", *(f"`{spec.name}` != 0" for spec in specs)])
    )
    daily = relevant_events.groupBy(entity_col, date_col).agg(
        bool_or("_active").alias("_active"),
        *(F.sum(spec.name).alias(spec.name) for spec in specs),
    )
    cumulative_window = entity_day_window(entity_col, date_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily.withColumns(
        {spec.name: F.sum(spec.name).over(cumulative_window) for spec in specs}
    ).filter("_active")


def compute_inbound_outbound_features(
    facts: DataFrame, window_days: Sequence[int] = (7, 30, 90), ratio_days: int = 30
) -> DataFrame:
    """Compute rolling inbound and outbound totals and the in/out amount ratio per account and active day."""
    legs = facts.selectExpr(
        "feature_date",
        "amount",
        "stack(2, customer_id, 'out', counterparty_id, 'in') AS (account_id, side)",
    )
    measures = {
        f"{side}_{name}": f"sum(IF(side = '{side}', {value}, 0))"
        for name, value in (("count", "1"), ("amount", "amount"))
        for side in ("in", "out")
    }
    daily = legs.groupBy("account_id", "feature_date").agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )

    def rolling_sum(name: str, days: int) -> Column:
        return rolling(F.sum, name, days, entity="account_id")

    ratio = try_divide(
        rolling_sum("in_amount", ratio_days), rolling_sum("out_amount", ratio_days)
    )
    return daily.select(
        "account_id",
        "feature_date",
        *(
            rolling_sum(name, days).alias(f"{name}_{days}d")
            for days in window_days
            for name in measures
        ),
        ratio.alias(f"in_out_ratio_{ratio_days}d"),
    )


def compute_new_counterparty_features(facts: DataFrame, days: int = 30) -> DataFrame:
    """Compute the number of first-time counterparties and their share of the amount paid, per customer and day."""
    is_new = days_since_previous(PAIR_KEY).isNull()
    daily = (
        facts.groupBy(*PAIR_KEY, "feature_date")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("new_amount", when(is_new, col("amount")))
        .groupBy(*FEATURE_KEY)
        .agg(
            F.count("new_amount").alias("new_counterparties_1d"),
            coalesce(F.sum("new_amount"), lit(0.0)).alias("new_amount"),
            F.sum("amount").alias("amount"),
        )
    )
    return daily.select(
        *FEATURE_KEY,
        "new_counterparties_1d",
        rolling(F.sum, "new_counterparties_1d", days).alias(
            f"new_counterparties_{days}d"
        ),
        (rolling(F.sum, "new_amount", days) / rolling(F.sum, "amount", days)).alias(
            f"new_amount_share_{days}d"
        ),
    )
