"""Compare each SQL-expressible query with its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyward.queries import facts_sql
from tallyward.queries.catalog import QUERIES
from tests.compare import assert_matches_sql

# Incremental queries reuse the reference SQL of their full-refresh equivalents.
_SQL_OVERRIDES = {
    "transaction_fact_merge": facts_sql.TRANSACTION_FACT,
    "stream_fact_upsert": facts_sql.TRANSACTION_FACT,
    "pair_summary_incremental_exact": facts_sql.PAIR_SUMMARY,
}

# These queries are covered by their operators' tests, using property checks or comparisons with NumPy.
QUERIES_WITHOUT_SQL = {
    *(
        "feature_sample",
        "feature_principal_components",
        "customer_day_anomalies",
        "behaviour_segments",
    ),
    *("laundering_classifier", "account_communities", "layering_cases"),
    *(
        "rolling_distinct_approx",
        "distinct_accounts_approx",
        "amount_quantiles_approx",
        "heavy_accounts_approx",
    ),
}

# These queries raise an error if there are no history files.
_QUERIES_REQUIRING_FILES = {
    *(
        "bronze_load_full",
        "bronze_load_daily",
        "bronze_quarantine",
        "silver_clean_full",
    ),
    *("medallion_full_refresh", "medallion_daily_run"),
}

CASES = [
    (name, data)
    for name in QUERIES
    for data in ("sample_data", "awkward_data", "empty_data")
    if name not in QUERIES_WITHOUT_SQL
    and not (data == "empty_data" and name in _QUERIES_REQUIRING_FILES)
]


def get_reference_sql(name: str) -> str:
    return _SQL_OVERRIDES.get(name) or getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since a single small query leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_its_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
