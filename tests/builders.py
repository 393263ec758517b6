"""Builders for small test inputs. All accounts, payments and malformed records are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.facts import build_facts
from tallyward.schemas import PAYMENT_HEADER, SILVER_SCHEMA
from tallyward.sources.datasets import create_arrow_dataframe

START = datetime(2024, 1, 1)
RUN_TIME = datetime(2025, 1, 1)


def at(days: float = 0, **offset: float) -> datetime:
    return START + timedelta(days=days, **offset)


def on(days: int) -> date:
    return at(days).date()


def payment(
    sender: str | None,
    receiver: str | None,
    amount: float | None,
    time: datetime | None,
    **overrides,
) -> dict:
    """Build a silver row ingested one day after the payment time, then apply any column ``overrides``."""
    amount = None if amount is None else float(amount)
    return {
        "tx_time": time,
        "from_bank": "013",
        "account2": sender,
        "to_bank": "13",
        "account4": receiver,
        "amount_received": amount,
        "receiving_currency": "Crown",
        "amount_paid": amount,
        "payment_currency": "Crown",
        "payment_format": "Wire",
        "is_laundering": 0,
        "ingested_at": (time or START) + timedelta(days=1),
    } | overrides


def make_silver_df(spark: SparkSession, payments: Iterable[dict]) -> DataFrame:
    return create_arrow_dataframe(
        spark, [tuple(row.values()) for row in payments], SILVER_SCHEMA
    )


def make_facts_df(spark: SparkSession, payments: Iterable[dict]) -> DataFrame:
    return build_facts(make_silver_df(spark, payments))


def generate_random_payments(
    seed: int, count: int, accounts: Sequence[str], days: Sequence[int]
) -> list[dict]:
    """Generate payments from a small set of times and amounts, so that ties and boundary values are common."""
    rng = random.Random(seed)
    return [
        payment(
            rng.choice(accounts),
            rng.choice(accounts),
            rng.choice([81, 89.99, 90, 95, 100, 100, 100.01, 9_000, 9_999.99, 10_000]),
            at(rng.choice(days), minutes=30 * rng.randrange(48)),
            payment_currency=rng.choice(["Crown", "Crown", "Mark", " Mark\t", None]),
            payment_format=rng.choice(["Wire", "wire", "Cash\xa0", ""]),
            is_laundering=rng.choice([0] * 12 + [1, None, 9]),
        )
        for _ in range(count)
    ]


def make_csv_line(
    sender: str, receiver: str, amount: object, time: datetime | str, label: object = 0
) -> str:
    raw_timestamp = time if isinstance(time, str) else f"{time:%Y/%m/%d %H:%M}"
    return f"{raw_timestamp},013,{sender},13,{receiver},{amount},Crown,{amount},Crown,Wire,{label}"


def write_csv(
    path: Path, lines: Iterable[str], header: str = PAYMENT_HEADER, line_end: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in [header, *lines]).encode())


def list_data_files(table_dir: str) -> set[str]:
    """Return the relative paths of a table's Parquet files. File names are unique to each write."""
    return {
        str(path.relative_to(table_dir))
        for path in Path(table_dir).glob("[!_]*/**/*.parquet")
    }
