"""Parse raw CSV lines into records with named columns."""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_csv, inline, when

from tallyward.functions.parsing import parse_amount, parse_label
from tallyward.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, LABEL

_PARSERS = {"double": parse_amount, "bigint": parse_label}

_CORRUPT_RECORD_COLUMN = "_miscounted"
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def normalise_names(names: Sequence[str]) -> list[str]:
    """Lower-case column names, replace spaces with underscores and suffix duplicates with their position."""
    base_names = [name.lower().replace(" ", "_") for name in names]
    name_counts = Counter(base_names)
    normalised: list[str] = []
    for position, name in enumerate(base_names):
        if name_counts[name] > 1:
            name = f"{name}{position}"
        while not name or name in normalised:
            name = f"{name}_{position}"
        normalised.append(name)
    return normalised


def parse_header(header: str) -> list[str]:
    """Parse a CSV header line into normalised column names."""
    return normalise_names(next(csv.reader([header]), []))


def _fields(names: Sequence[str]) -> Column:
    schema = ", ".join(
        [
            *(f"field{position} string" for position in range(len(names))),
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )
    # The generator blocks predicate pushdown, so each line is parsed once even when filtering on many fields.
    return inline(array(from_csv("line_text", schema, _CSV_OPTIONS))).alias(
        *names, _CORRUPT_RECORD_COLUMN
    )


def split_fields(
    lines: DataFrame, names: Sequence[str], *passthrough_columns: Column | str
) -> DataFrame:
    """Split ``line_text`` into string columns. Empty and missing fields become null; extra fields are ignored."""
    return lines.select(*passthrough_columns, _fields(names)).drop(
        _CORRUPT_RECORD_COLUMN
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Parse ``lines`` against the bronze schema. ``defect`` and ``line_text`` are set only for invalid records."""
    typed_columns = {
        name: _PARSERS[dtype](col(name))
        for name, dtype in BRONZE_SCHEMA.items()
        if dtype != "string"
    }
    parse_failed = {
        name: col(name).isNotNull() & value.isNull()
        for name, value in typed_columns.items()
    }
    defect = (
        when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), "field_count")
        .when(parse_failed["amount_received"] | parse_failed["amount_paid"], "amount")
        .when(parse_failed[LABEL], "label")
    )
    validated = (
        lines.select("*", _fields(BRONZE_COLUMNS))
        .withColumns({**typed_columns, "defect": defect})
        .drop(_CORRUPT_RECORD_COLUMN)
    )
    return validated.withColumn(
        "line_text", when(col("defect").isNotNull(), col("line_text"))
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records with the bronze columns first, dropping the file path, raw line and defect."""
    extra_columns = [
        name
        for name in records.columns
        if name not in (*BRONZE_COLUMNS, "file_path", "line_text", "defect")
    ]
    return records.filter("defect IS NULL").select(*BRONZE_COLUMNS, *extra_columns)


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the file path, raw line and defect of each invalid record."""
    return records.filter("defect IS NOT NULL").select(
        "file_path", "line_text", "defect"
    )
