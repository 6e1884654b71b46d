"""Matching a batch with the application table, and finding its source system: expected rows written out by hand."""

from __future__ import annotations

from typing import NamedTuple

import pytest
from pyspark.errors import PySparkException

from keelson.operators import lookups as LK
from keelson.operators import merge as M


class Payload(NamedTuple):
    target: str
    kind: str


KEYS, PAYLOAD = ["id", "system"], [Payload("name", M.TEXT), Payload("pay", "number")]
SCHEMA = "id string, system int, name string, pay int"


@pytest.fixture(scope="module")
def sides(spark):
    table = [("A", 1, "Ann", 5), ("B", 1, "Bob", 5), ("C", 1, None, None), ("D", 2, "Dan", 1), (None, 1, "nobody", 1), ("E", 1, "Eve", 1)]
    batch = [("a ", 1, "ann", 5), ("B", 1, "Bob", 6), ("C", 1, "", 0), ("D", 1, "Dan", 1), (None, 1, "nobody", 2), ("F", None, "Fay", 1)]
    return spark.createDataFrame(table, SCHEMA), spark.createDataFrame(batch, SCHEMA)


def test_sides_of_every_key(sides):
    assert {tuple(r) for r in M.match_sides(*sides, KEYS).collect()} == {
        ("A", 1, "both"), ("B", 1, "both"), ("C", 1, "both"), ("D", 2, "table"), ("D", 1, "batch"), ("E", 1, "table"),
        (None, 1, "table"), (None, 1, "batch"), ("F", None, "batch")}


def test_change_feed_lists_inserts_and_real_changes_only(sides):
    feed = M.feed_batch(*sides, KEYS, PAYLOAD)
    rows = {tuple(r) for r in feed.collect()}
    assert rows == {(M.UPDATE, "B", 1), (M.INSERT, "D", 1), (M.INSERT, None, 1), (M.INSERT, "F", None)}
    assert tuple(M.merge_counts(feed).first()) == (4, 3, 1)
    assert tuple(M.merge_counts(feed.limit(0)).first()) == (0, 0, 0)


def test_source_system_needs_exactly_one_match(spark):
    systems = spark.createDataFrame([(1, "Workday"), (2, "Old"), (3, "old ")], "SRC_SYS_ID short, SRC_SYS_NAME string")
    parts = spark.createDataFrame([(7, "Not Applicable")], "SUB_SRC_SYS_ID short, SUB_SRC_SYS_NAME string")
    bridge = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "SRC_SYS_ID short, SUB_SRC_SYS_ID short")
    assert tuple(LK.resolve_source_system(bridge, systems, parts, "workday", "not applicable").first()) == (1, 7)
    assert tuple(LK.resolve_source_system(bridge, systems, parts, "Missing", "Not Applicable").first()) == (None, None)
    with pytest.raises(PySparkException):
        LK.resolve_source_system(bridge, systems, parts, "Old", "Not Applicable").collect()
