"""Landing files archived as a table of ``(file_path, line_no, line_text)``, where line 1 is the header."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyward.sources.files import TempDirectory
from tallyward.sources.landing import LandingZone, is_blank, to_readable_path

# Replaces a missing or blank header, because readers treat the first non-blank line as the header.
_PLACEHOLDER_HEADER = "unnamed"


def filter_record_lines(archive: DataFrame) -> DataFrame:
    """Return the record lines, excluding headers and empty lines."""
    return archive.filter("line_no > 1 AND line_text != ''").select(
        "file_path", "line_text"
    )


def restore_files(
    archive: DataFrame, landing: LandingZone, lines_per_file: int = 1_000_000
) -> None:
    """Restore archived files to the landing zone, writing each atomically to the path from ``to_readable_path``.

    No task writes more than ``lines_per_file`` records of one file. Longer files are split into parts that
    each repeat the header. Loads report all parts under the original file path.
    """
    chunked_lines = archive.withColumn(
        "piece", expr(f"greatest(line_no - 2, 0) div {lines_per_file:d}")
    )
    file_parts = chunked_lines.select("file_path", "piece").distinct()
    raw_headers = archive.filter((col("line_no") == 1) & ~is_blank(col("line_text")))
    headers = file_parts.join(raw_headers, "file_path", "left").fillna(
        {"line_no": 1, "line_text": _PLACEHOLDER_HEADER}
    )
    lines = chunked_lines.filter("line_no > 1").unionByName(headers)

    staging = TempDirectory(archive.sparkSession, landing.folder.path, "_restoring")
    try:
        (
            lines.repartition("file_path", "piece")
            .sortWithinPartitions("file_path", "piece", "line_no")
            .drop("line_no")
            .write.partitionBy("file_path", "piece")
            .text(staging.path)
        )
        for staged_path in staging.glob("file_path=*/piece=*/part-*"):
            file_path, part_index = (
                unquote(segment.split("=", 1)[1])
                for segment in staged_path.split("/")[:2]
            )
            staging.move(
                staged_path,
                landing.folder,
                _build_part_path(file_path, int(part_index)),
            )
    finally:
        staging.discard()


def _build_part_path(file_path: str, part_index: int) -> str:
    if file_path.startswith("/") or ".." in file_path.split("/"):
        raise ValueError(
            f"the archived path {file_path!r} leads out of the landing folder"
        )
    return to_readable_path(file_path, part_index)
