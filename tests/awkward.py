"""A tiny set of extracts full of edge cases. All rows are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyward.schemas import BRONZE_COLUMNS, PAYMENT_HEADER
from tests.builders import at, make_csv_line, on, payment, generate_random_payments

EXTRACTS = (
    "silver_transactions",
    "bronze_transactions",
    "landing_lines",
    "ingestion_manifest",
    "feature_store_audit",
    "bank_accounts",
    "scoring_requests",
)

_ACCOUNTS = ["HUB"] * 5 + ["007", "7", "a", "A", "A ", "O'Neil", "￮", "\U0001f4b6", ""]

# Days on the boundaries of the 7, 30 and 90 day windows, the lookback period and the training cutoff.
_DAYS = [
    0,
    6,
    7,
    29,
    30,
    89,
    90,
    174,
    175,
    176,
    212,
    213,
    243,
    244,
    265,
    266,
    270,
    272,
    273,
]

_TIMESTAMP_STRINGS = [
    *(
        "2024/02/29 23:59",
        "2023/02/29 10:00",
        "2024/13/01 08:00",
        "2024/01/01 24:00",
        "2024/1/5 3:04",
    ),
    *(
        " 2024/01/05 03:04",
        "2024/01/05 03:04:05",
        "2024-01-05",
        "2024-01-05T03:04",
        "2024-01-05 03:04:05.25",
    ),
    *("2024-02-30", "2024", "03:04", "now", "  ", ""),
]


def write_extracts(
    output_dir: Path, reference_dir: str, rows: dict[str, list[dict]]
) -> str:
    """Write each extract using its schema from ``reference_dir``. Extracts missing from ``rows`` are empty."""
    for name in EXTRACTS:
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet").remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def build_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(7)
    silver_rows = _build_silver_rows(rng)
    return {
        "silver_transactions": silver_rows,
        "bronze_transactions": _build_bronze_rows(rng, silver_rows),
        "landing_lines": _build_landing_rows(),
        "ingestion_manifest": [
            {
                "partition_date": day,
                "status": status,
                "processed_at": at(270, hours=index),
            }
            for index, (day, status) in enumerate(
                [
                    ("2024-09-17", "SUCCESS"),
                    ("2024-09-17", "FAILED"),
                    ("2024-09-18", "success"),
                ]
                + [("2024-9-27", "SUCCESS"), ("2024-09-30", "RUNNING")]
            )
        ],
        "feature_store_audit": [
            {
                "customer_id": account,
                "feature_date": on(day),
                "feature_created_at": at(300 + rng.randrange(3)),
            }
            for account in sorted(set(_ACCOUNTS))
            for day in rng.sample(_DAYS, 12)
        ],
        "bank_accounts": [
            {
                "account_id": rng.choice([*_ACCOUNTS[:-2], None, "idle"]),
                "entity_id": rng.choice([1, 2, 3, 4, None]),
            }
            for _ in range(25)
        ],
        "scoring_requests": [
            {
                "request_id": index,
                "customer_id": rng.choice([*_ACCOUNTS, None, "nobody"]),
                "requested_at": time,
            }
            for index, time in enumerate(
                [None, *(at(day + offset) for day in _DAYS for offset in (0, 0.5, 1))]
            )
        ],
    }


def _build_silver_rows(rng: random.Random) -> list[dict]:
    rows = generate_random_payments(1, 900, _ACCOUNTS, _DAYS)
    rows += generate_random_payments(
        2, 25, [f"rare{index}" for index in range(12)], _DAYS
    )
    for row in rng.sample(rows, 150):
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=48),
                timedelta(hours=48, microseconds=1),
                timedelta(200),
            ]
        )
        overrides = rng.choice(
            [
                {},
                {"payment_format": " Card"},
                {"is_laundering": None},
                {"from_bank": None},
            ]
        )
        rows.append(row | overrides | {"ingested_at": row["ingested_at"] + delay})
    for row in rng.sample(rows, 30):
        row["ingested_at"] = datetime(2024, 9, rng.choice([24, 28, 29]))
    rows += [
        payment("A", "7", amount, at(7))
        for amount in (None, 0, -0.0, -5, math.nan, math.inf, 1e-6, 12e9)
    ]
    rows += [payment("A", "7", 5, at(7, microseconds=offset)) for offset in (0, 1, -1)]
    rows += [
        payment(None, "7", 5, at(7)),
        payment("A", None, 5, None),
        payment("A", "7", 100, None),
    ] * 2
    rows += [
        payment("self", "self", 5, at(7)),
        payment("early", "7", 5, at(30), ingested_at=at(29)),
    ]
    rows += [
        payment(a, b, 5, at(7), ingested_at=at(day))
        for a, b, day in (("A|B", "C", 8), ("A", "B|C", 272))
    ]
    rows += [payment("A\\", "|B", 5, at(7)), payment("A\\|", "B", 5, at(7))]
    return rows + [payment("HUB", "007", 42, at(90))] * 400


def _build_bronze_rows(rng: random.Random, silver_rows: list[dict]) -> list[dict]:
    def make_raw_timestamp(time: datetime | None) -> str | None:
        use_valid_format = time and rng.random() < 0.7
        return (
            f"{time:%Y/%m/%d %H:%M}"
            if use_valid_format
            else rng.choice([None, *_TIMESTAMP_STRINGS])
        )

    sample = rng.sample(silver_rows[:-400], 300) + silver_rows[-420:-390]
    return [
        dict(zip(BRONZE_COLUMNS, row.values()))
        | {"tx_time": make_raw_timestamp(row["tx_time"])}
        for row in sample
    ]


def _build_landing_rows() -> list[dict]:
    def make_valid_lines(seed: int, count: int) -> list[str]:
        payments = generate_random_payments(seed, count, _ACCOUNTS, _DAYS)
        return [
            make_csv_line(
                row["account2"], row["account4"], row["amount_paid"], row["tx_time"]
            )
            for row in payments
        ]

    amounts = [
        "5",
        "5.0",
        "+5",
        "5.",
        ".5",
        "5e2",
        "1e999",
        "NaN",
        "Infinity",
        "5d",
        "0x10",
        '"1,250.00"',
        "",
        "-0",
    ]
    edge_case_lines = [
        *(make_csv_line("A", "7", amount, at(1)) for amount in amounts),
        *(
            make_csv_line("A", "7", 6, at(1), label)
            for label in ("1", "01", "-1", "1.0", "x", "", "9" * 30)
        ),
        *(make_csv_line("A", "7", 7, time) for time in _TIMESTAMP_STRINGS),
        *(
            make_csv_line(sender, "7", 8, at(1))
            for sender in ('"a,b"', '"say ""hi"""', '""', " A", "back\\slash", "#1")
        ),
        make_csv_line("unit\x1fseparator", "7", 8, at(1)),
        make_csv_line("A", "7", 9, at(1)) + ",surplus",
        make_csv_line("A", "7", 10, at(1)) + ",",
        make_csv_line("A", "7", 11, at(1)).rsplit(",", 2)[0],
        *("", "   ", "," * 10, "# remark", PAYMENT_HEADER),
    ]
    payment_files = {
        "raw/main_Trans.csv": make_valid_lines(3, 80) + edge_case_lines,
        "raw/Transfers/nested.csv": make_valid_lines(3, 20),
        "raw/_old/b_Trans.csv": [*make_valid_lines(12, 5), "cut,short"],
        "raw/.1/~1~/_Trans.csv": [*make_valid_lines(13, 5), "cut,short"],
        "raw/empty_Trans.csv": [],
        "raw/main_Trans.csv.bak": make_valid_lines(4, 5),
        "raw/main_trans.csv": make_valid_lines(5, 5),
        "raw-old/main_Trans.csv": make_valid_lines(6, 5),
        "partitions/2024-09-17/day_Trans.csv": make_valid_lines(7, 10),
        "partitions/2024-09-18/day_Trans.csv": make_valid_lines(8, 10),
        "partitions/2024-09-19/day_Trans.csv": [],
        "partitions/2024-09-27/day [1] 100%_Trans.csv": make_valid_lines(8, 15)
        + make_valid_lines(3, 5)
        + edge_case_lines,
        "partitions/2024-09-30/day_Trans.csv": make_valid_lines(9, 15),
        "partitions/stray_Trans.csv": make_valid_lines(10, 5),
        "feeds/same layout+/a.csv": edge_case_lines,
    }
    files = {
        path: [PAYMENT_HEADER, *lines] for path, lines in payment_files.items()
    } | {
        "feeds/mixed/a.csv": [
            'ToID,FromID,"USD Amount",Note.1',
            "B,A,5,x",
            "B,A,5.0,x",
            "B,A,5,y",
            "B,,5,x",
        ],
        "feeds/mixed/b.csv": [
            "from_id,to_id,usd_amount,AMOUNT PAID,Date Time",
            "A,B,1,2,2024-01-05",
            "A,B,1,0,",
        ],
        "feeds/mixed/c.csv": ["from_id,amount", "A,5"],
        "raw/headless_Trans.csv": ["", *make_valid_lines(11, 3)],
        "feeds/_other/a.csv": ['ToID,FromID,"USD Amount",Note.1', "B,A,5,x"],
    }
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
