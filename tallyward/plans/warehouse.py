"""Warehouse table definitions and their storage layouts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.features import INTERMEDIATE_COLUMNS
from tallyward.operators.quality.checks import assert_checks_pass
from tallyward.schemas import FEATURE_KEY, PAIR_KEY
from tallyward.session import WAREHOUSE_SETTINGS, configure
from tallyward.sources.manifest import Manifest
from tallyward.sources.table import Table

# Alerts are hash-partitioned by customer ID. Changing the bucket count requires recreating the table.
ALERT_BUCKETS = 16

# The tables downstream of silver, and all tables from bronze to the serving table, in build order.
MODEL_LAYERS = ("fact", "pairs", "features", "store")
LAYERS = ("bronze", "silver", *MODEL_LAYERS)


class Warehouse:
    """All tables under one root directory, on any file system shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark, WAREHOUSE_SETTINGS)
        self.root = str(root)

        def make_table(name: str, **layout) -> Table:
            return Table(spark, f"{root}/{name}", **layout)

        make_load_partitioned_table = partial(
            make_table, partition_by=["load_id"], hidden=["load_id"]
        )
        make_date_partitioned_table = partial(
            make_table,
            partition_by=["feature_date"],
            cluster_by=["customer_id"],
            key=FEATURE_KEY,
        )

        def make_expr_partitioned_table(
            name: str, partition_column: str, partition_expr: str, **layout
        ) -> Table:
            partition_options = {
                "partition_by": [partition_column],
                "derived": {partition_column: partition_expr},
                "hidden": [partition_column],
            }
            return make_table(
                name, cluster_by=["customer_id"], **partition_options, **layout
            )

        self.manifest = Manifest(spark, f"{root}/manifest")
        self.bronze = make_load_partitioned_table("bronze")
        self.bronze_quarantine = make_load_partitioned_table("bronze_quarantine")
        # Each day is subpartitioned by delivery, so reloading a delivery overwrites its previous rows.
        self.silver = make_table(
            "silver",
            partition_by=["tx_day", "delivery"],
            cluster_by=["account2", "account4"],
            derived={"tx_day": "to_date(tx_time)"},
            hidden=["tx_day", "delivery"],
        )
        self.silver_copy = make_table(
            "silver_copy", partition_by=["delivery"], hidden=["delivery"]
        )
        self.silver_staging = make_table("silver_staging")
        self.fact_quarantine = make_table("fact_quarantine")
        self.fact = make_date_partitioned_table(
            "fact",
            key=["transaction_key"],
            cluster_by=["customer_id", "payment_format"],
        )
        # Active pairs are concentrated in recent weeks, so updates skip older partitions with no reactivated pairs.
        self.pairs = make_expr_partitioned_table(
            "pairs",
            "last_week",
            "trunc(last_transaction_at, 'week')",
            key=PAIR_KEY,
            keys_move=True,
        )
        self.features = make_date_partitioned_table(
            "features", hidden=INTERMEDIATE_COLUMNS
        )
        self.store = make_date_partitioned_table("store")
        self.alerts = make_expr_partitioned_table(
            "alerts",
            "bucket",
            f"pmod(xxhash64(customer_id), {ALERT_BUCKETS})",
            key=["customer_id"],
        )
        self.rates = make_table("rates")
        self.case_evidence = make_table("case_evidence")
        # Streaming jobs append to these directories.
        self.checkpoints_path = f"{root}/checkpoints"
        self.alert_inputs_path = f"{root}/alert_inputs"
        self.daily_totals_path = f"{root}/daily_totals"
        self.late_rows_path = f"{root}/late_rows"
        self.bursts_path = f"{root}/bursts"

    @property
    def layers(self) -> dict[str, Table]:
        """The six tables from bronze to the serving table, keyed by name."""
        return {name: getattr(self, name) for name in LAYERS}

    def read_layers(self, *names: str) -> dict[str, DataFrame]:
        """Read the given layers into DataFrames, keyed by name."""
        return {name: self.layers[name].read() for name in names}

    def create_views(self) -> None:
        """Register the current snapshot of each existing layer as a temporary view of the same name."""
        for name, table in self.layers.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)

    def test(self, *names: str) -> None:
        """Run the declared data quality checks on the given layers and raise if any fail."""
        assert_checks_pass(self.read_layers(*names))
