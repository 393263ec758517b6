"""Readers for the landing zone, where source systems deliver CSV files.

``raw/`` holds historical data, ``partitions/YYYY-MM-DD/`` holds daily deliveries, and ``feeds/NAME/`` holds
feeds with source-specific schemas. Files are read as raw lines and parsed afterwards, so that invalid
records can be quarantined with their original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split_part,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from tallyward.functions.text import quoted_column
from tallyward.schemas import PAYMENT_HEADER
from tallyward.session import configure
from tallyward.sources.files import HadoopDirectory, escape_glob

Reader = DataFrameReader | DataStreamReader

HISTORY_FOLDER = "raw"
DAILY_FOLDER = "partitions"
FEEDS_FOLDER = "feeds"

# Payment file paths contain this marker and end with this extension (case-sensitive).
PAYMENT_FILE_MARKER = "Trans"
CSV_EXTENSION = ".csv"

_CSV_DISCOVERY_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{CSV_EXTENSION}",
}

# With these options the CSV reader only skips each file's header and blank lines. A line that happens to
# contain the separator is treated as malformed and preserved intact in the corrupt record column.
_RAW_LINE_OPTIONS = {
    "header": "true",
    "sep": "\x1f",
    "quote": "",
    "columnNameOfCorruptRecord": "malformed_line",
}

# A path segment may be prefixed with a ~N~ tag that is not part of the original name. The tag distinguishes the
# chunks of a large file, and escapes names that Spark would treat as hidden because of their first character.
_TAG, _HIDDEN = "~[0-9]+~", "[_.]"


class NoPaymentFilesError(FileNotFoundError):
    """Raised when a load finds no payment files."""


class HiddenFileError(ValueError):
    """Raised when Spark would silently skip an input file because its name or a parent folder is hidden."""


def to_readable_path(file_path: str, chunk_index: int = 0) -> str:
    """Return a Spark-readable path for a delivered file or one of its chunks. Reversed by ``to_original_path``."""

    def tag_segment(name: str, index: int = 0) -> str:
        return (
            f"~{index}~{name}"
            if index or not name or re.match(f"{_HIDDEN}|{_TAG}", name)
            else name
        )

    *folders, name = file_path.split("/")
    return "/".join([*map(tag_segment, folders), tag_segment(name, chunk_index)])


def get_daily_folder(day: date) -> str:
    """Return the relative folder path for a delivery date."""
    return f"{DAILY_FOLDER}/{day.isoformat()}"


def is_payment_file(file_path: Column) -> Column:
    """Check whether a path relative to the landing zone is a payment file."""
    return file_path.contains(PAYMENT_FILE_MARKER) & file_path.endswith(CSV_EXTENSION)


def is_blank(line: Column) -> Column:
    """Check whether a line has only spaces and control characters. Spark's CSV reader skips such lines."""
    return line.rlike(r"\A[\x00-\x20]*\z")


def extract_subfolder(file_path: Column, parent: str) -> Column:
    """Extract the delivery date or feed name from a path under ``parent``, or null for other paths."""
    return when(
        file_path.like(f"{parent}/%/%"), split_part(file_path, lit("/"), lit(2))
    )


def extract_load_folder(file_path: Column) -> Column:
    """Extract a file's load folder (``raw`` or ``partitions/DATE``), or null for other paths."""
    daily_folder = concat(
        lit(f"{DAILY_FOLDER}/"), extract_subfolder(file_path, DAILY_FOLDER)
    )
    return when(file_path.startswith(f"{HISTORY_FOLDER}/"), HISTORY_FOLDER).otherwise(
        daily_folder
    )


def to_original_path(path: Column) -> Column:
    """Restore the original path by percent-decoding it and stripping ``~N~`` tags."""
    return regexp_replace(
        url_decode(replace(path, lit("+"), lit("%2B"))), f"(^|/){_TAG}", "$1"
    )


class LandingZone:
    """Reads the landing zone as ``(file_path, line_text)`` rows.

    Paths are relative to the root and percent-encoded. Apply ``to_original_path`` to the few that are persisted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.folder = HadoopDirectory(spark, root)

    def payment_files(self, folder: str) -> Iterator[str]:
        """Iterate over the payment file paths in ``folder``. A missing folder yields nothing."""
        return (
            path
            for path in self.folder.search(folder, f"*{CSV_EXTENSION}")
            if PAYMENT_FILE_MARKER in path
        )

    def delivery_days(self) -> list[date]:
        """List the dates that have a daily delivery folder."""
        days = []
        for folder in self.folder.glob(f"{DAILY_FOLDER}/????-??-??"):
            with suppress(ValueError):
                days.append(date.fromisoformat(folder.removeprefix(f"{DAILY_FOLDER}/")))
        return days

    def payment_lines(self, folders: Sequence[str]) -> DataFrame:
        """Read the record lines of the payment files in ``folders``. Each folder must contain a payment file.

        Spark logs a warning for each file with an unexpected header.
        """
        for folder in folders:
            if not any(self.payment_files(folder)):
                raise NoPaymentFilesError(
                    f"no payment files in {self.folder.path}/{folder}"
                )
            self._refuse_hidden_files(folder, PAYMENT_FILE_MARKER)
        lines = self._record_lines(
            self.spark.read, [self._locate(folder) for folder in folders]
        )
        return lines.filter(is_payment_file(col("file_path")))

    def blank_payment_lines(self, folder: str) -> DataFrame:
        """Read the whitespace-only lines that ``payment_lines`` skips, for callers that must account for them."""
        lines = self._blank_lines(self.spark.read, self._locate(folder))
        return lines.filter(is_payment_file(col("file_path")))

    def all_lines(self, folders: Sequence[str]) -> DataFrame:
        """Read all CSV lines in ``folders``, including headers, and flag those in each file's first split."""
        text_df = self.spark.read.options(**_CSV_DISCOVERY_OPTIONS).text(
            [self._locate(folder) for folder in folders]
        )
        in_first_split = expr("_metadata.file_block_start = 0 AS in_first_split")
        return text_df.select(
            self._relative_path(), col("value").alias("line_text"), in_first_split
        )

    def stream_payment_lines(self, max_files_per_batch: int = 1000) -> DataFrame:
        """Stream the record lines and blank lines of the daily payment files, processing each file once."""

        def create_reader() -> DataStreamReader:
            # The default maxFileAge would ignore files more than a week older than the newest one.
            return self.spark.readStream.options(
                maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
            )

        self.folder.make(DAILY_FOLDER)
        self._refuse_hidden_files(DAILY_FOLDER, PAYMENT_FILE_MARKER)
        folder = self._locate(DAILY_FOLDER)
        path = col("file_path")
        lines = self._record_lines(create_reader(), folder).union(
            self._blank_lines(create_reader(), folder)
        )
        return lines.filter(
            is_payment_file(path) & extract_subfolder(path, DAILY_FOLDER).isNotNull()
        )

    def headers(self, folder: str) -> DataFrame:
        """Return the first line of each CSV file in ``folder`` as ``(file_path, header)`` rows."""
        self._refuse_hidden_files(folder)
        first_split_df = (
            self.all_lines([folder])
            .filter("in_first_split")
            .withColumn("position", monotonically_increasing_id())
        )
        return first_split_df.groupBy("file_path").agg(
            min_by("line_text", "position").alias("header")
        )

    def _refuse_hidden_files(self, folder: str, marker: str = "") -> None:
        for hidden_path in self.folder.search(folder, f"{_HIDDEN}*"):
            for path in (
                hidden_path,
                *self.folder.search(hidden_path, f"*{CSV_EXTENSION}"),
            ):
                if marker in path and path.endswith(CSV_EXTENSION):
                    raise HiddenFileError(
                        f"Spark would skip {path}; move it away, or to {to_readable_path(path)} to load it"
                    )

    def _locate(self, path: str) -> str:
        return escape_glob(f"{self.folder.path}/{path}")

    def _relative_path(self) -> Column:
        return substr("_metadata.file_path", lit(len(self.folder.uri) + 2)).alias(
            "file_path"
        )

    def _record_lines(self, reader: Reader, location: str | list[str]) -> DataFrame:
        schema = (
            StructType()
            .add(PAYMENT_HEADER, StringType())
            .add("malformed_line", StringType())
        )
        df = (
            reader.schema(schema)
            .options(**_CSV_DISCOVERY_OPTIONS, **_RAW_LINE_OPTIONS)
            .csv(location)
        )
        line = coalesce("malformed_line", quoted_column(PAYMENT_HEADER))
        return df.select(self._relative_path(), line.alias("line_text"))

    def _blank_lines(self, reader: Reader, location: str) -> DataFrame:
        df = (
            reader.options(**_CSV_DISCOVERY_OPTIONS)
            .text(location)
            .filter("value != ''")
            .filter(is_blank(col("value")))
        )
        return df.select(self._relative_path(), col("value").alias("line_text"))
