"""Tests that every CLI command and query is documented."""

import re
from pathlib import Path

from farelake.cli import COMMANDS
from farelake.plans.catalog import QUERIES


def get_documented_names(doc_path: str) -> set[str]:
    text = (Path(__file__).parents[1] / doc_path).read_text(encoding="utf-8")
    return set(re.findall(r"^\| `([\w-]+)` \|", text, re.MULTILINE))


def test_every_command_is_documented():
    assert COMMANDS.keys() <= get_documented_names("README.md")


def test_every_query_is_documented():
    assert QUERIES.keys() == get_documented_names("docs/queries.md")
