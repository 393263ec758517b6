"""Single-pass variances and correlations for many columns.

A ``corr`` aggregate per pair keeps six running values and divides on every row; for thirty columns that
is too wide for code generation. Instead, each task reduces a block of rows with one matrix product and
updates its running moments, holding one block in memory at a time. Spark then merges the per-task results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyward.sources.datasets import create_arrow_dataframe

# Per-task moments for the columns at indices a and b. Sums of squares and products are centred on the task's means.
_BLOCK_SCHEMA = "a bigint, b bigint, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double"


def compute_pairwise_moments(
    df: DataFrame, columns: Sequence[str], block_size: int = 250_000
) -> DataFrame:
    """Compute moments for each ordered pair of ``columns``, using the rows where both are present.

    ``n`` is the number of those rows, ``mean_a`` the first column's mean, ``covariance`` the sample covariance
    and ``correlation`` the Pearson coefficient, which is null if either column is constant.
    """
    values = df.selectExpr(*(f"CAST({name} AS double)" for name in columns))
    moments = _merge_block_moments(
        values.mapInArrow(
            _make_block_summariser(len(columns), block_size), _BLOCK_SCHEMA
        )
    )
    pair_rows = [
        (a, b, name_a, name_b)
        for a, name_a in enumerate(columns)
        for b, name_b in enumerate(columns)
    ]
    pairs = create_arrow_dataframe(
        df.sparkSession,
        pair_rows,
        "a bigint, b bigint, feature_a string, feature_b string",
    )
    correlation_sql = "IF(a = b, 1D, greatest(-1D, least(1D, products / (sqrt(squares_a) * sqrt(squares_b)))))"
    return pairs.join(moments, ["a", "b"], "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(n, 0) AS n",
        "mean_a",
        "try_divide(products, n - 1) AS covariance",
        f"IF(squares_a > 0 AND squares_b > 0, {correlation_sql}, NULL) AS correlation",
    )


def _merge_block_moments(block_moments: DataFrame) -> DataFrame:
    """Merge partial moments per column pair, correcting for the offset between block means and overall means."""
    window = Window.partitionBy("a", "b")
    n = col("n")
    # Subtract the minimum mean first so that equal means introduce no rounding error.
    shifted_means = {
        f"above_{side}": col(f"mean_{side}") - F.min(f"mean_{side}").over(window)
        for side in "ab"
    }
    offsets = {
        f"offset_{side}": col(f"above_{side}")
        - F.sum(n * col(f"above_{side}")).over(window) / F.sum(n).over(window)
        for side in "ab"
    }
    return (
        block_moments.withColumns(shifted_means)
        .withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * mean_a) / sum(n) AS mean_a"),
            expr("sum(squares_a + n * offset_a * offset_a) AS squares_a"),
            expr("sum(squares_b + n * offset_b * offset_b) AS squares_b"),
            expr("sum(products + n * (offset_a * offset_b)) AS products"),
        )
    )


def _make_block_summariser(
    num_cols: int, block_size: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. It is self-contained, so executors need numpy but not this package."""

    def update_moments(moments: np.ndarray, block: np.ndarray) -> None:
        # Group rows by missing-value pattern, so each group is a dense matrix over its present columns.
        counts, means, squares, products = moments
        while len(block):
            is_present = ~np.isnan(block)
            same_pattern = (is_present == is_present[0]).all(axis=1)
            (column_indices,) = np.nonzero(is_present[0])
            values = block[same_pattern][:, column_indices]
            block = block[~same_pattern]
            shifted = values - values[0]
            shifted_mean = shifted.mean(axis=0)
            shifted -= shifted_mean
            group_products = shifted.T @ shifted
            pairs = np.ix_(column_indices, column_indices)
            delta = (values[0] + shifted_mean)[:, None] - means[pairs]
            weight = len(values) / (counts[pairs] + len(values))
            weighted_delta = counts[pairs] * weight * delta
            squares[pairs] += (
                group_products.diagonal()[:, None] + weighted_delta * delta
            )
            products[pairs] += group_products + weighted_delta * delta.T
            means[pairs] += weight * delta
            counts[pairs] += len(values)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [a, b] of the means and squares describes column a, over the rows where column b is also present.
        moments = np.zeros((4, num_cols, num_cols))
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                columns = batch.slice(start, block_size).columns
                update_moments(
                    moments,
                    np.column_stack(
                        [column.to_numpy(zero_copy_only=False) for column in columns]
                    ),
                )
        counts, means, squares, products = moments
        a, b = np.nonzero(counts)
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": counts[a, b].astype(np.int64),
                "mean_a": means[a, b],
                "mean_b": means[b, a],
                "squares_a": squares[a, b],
                "squares_b": squares[b, a],
                "products": products[np.minimum(a, b), np.maximum(a, b)],
            }
        )

    return summarise_partition


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], min_rows: int = 11
) -> DataFrame:
    """Compute the Pearson correlation for each ordered column pair; null with fewer than ``min_rows`` observations."""
    correlation = when(col("n") >= min_rows, col("correlation"))
    return compute_pairwise_moments(df, columns).select(
        "feature_a", "feature_b", correlation.alias("correlation")
    )


def compute_principal_components(
    correlations: DataFrame, num_components: int = 5
) -> DataFrame:
    """Compute the loadings and explained variance ratios of a correlation matrix's top principal components.

    Constant features are excluded. Only the matrix is collected, and its size is bounded by the number of features.
    """
    entries = {
        (a, b): value
        for a, b, value in correlations.select(
            "feature_a", "feature_b", "correlation"
        ).collect()
    }
    features = sorted(
        a for (a, b), value in entries.items() if a == b and value is not None
    )
    matrix = np.array([entries[a, b] for a in features for b in features]).reshape(
        len(features), len(features)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    loadings = []
    for component, index in enumerate(
        np.argsort(-eigenvalues)[:num_components], start=1
    ):
        vector = eigenvectors[:, index] * (
            1 if eigenvectors[:, index].sum() >= 0 else -1
        )
        variance_ratio = max(float(eigenvalues[index]), 0.0) / len(features)
        loadings += [
            (component, feature, float(loading), variance_ratio)
            for feature, loading in zip(features, vector)
        ]
    schema = "component int, feature string, loading double, explained_share double"
    return create_arrow_dataframe(correlations.sparkSession, loadings, schema)
