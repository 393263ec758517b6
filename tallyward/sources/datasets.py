"""Helpers for reading Parquet extracts and creating small parameter tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.session import configure


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, interpreting timestamps without a time zone as UTC."""
    df = configure(spark).read.parquet(f"{data_dir}/{name}.parquet")
    ntz_columns = [column for column, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        {column: col(column).cast("timestamp") for column in ntz_columns}
    )


def create_arrow_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame with known size statistics, using Arrow to bypass the Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
