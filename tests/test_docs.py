"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
import shlex
from pathlib import Path

from tallyward.cli import build_parser
from tallyward.plans import silver
from tallyward.plans.warehouse import Warehouse
from tallyward.queries.catalog import QUERIES
from tests.builders import at, payment, make_silver_df

ROOT = Path(__file__).resolve().parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_every_query_is_listed_with_its_docstring_summary():
    query_docs = (ROOT / "docs/queries.md").read_text(encoding="utf-8")
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in query_docs


def test_readme_commands_are_valid():
    commands = re.findall(r"^tallyward (.+)$", README, re.MULTILINE)
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command))


def test_readme_example_runs(spark, tmp_path, capsys):
    silver.overwrite_with_clean_rows(
        make_silver_df(spark, [payment("SENDER", "B", 5, at(0))]),
        Warehouse(spark, str(tmp_path)),
    )
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example.replace('"wh"', repr(str(tmp_path))), {})
    assert capsys.readouterr().out.count("SENDER") == 2
