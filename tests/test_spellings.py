"""Bringing names to one spelling, over small made-up dimensions."""

from __future__ import annotations

import pytest

from paddock.plans.pipeline import Layout
from paddock.plans.spellings import conform_stored
from paddock.session import new_work_root
from paddock.sinks.tables import read_table, write_full_refresh


@pytest.fixture
def layout(spark):
    layout = Layout(new_work_root(spark, "test-spellings"))
    nationality = "id int, nationality string"
    drivers = ["Testish", "Testish", " testish", " Testish ", "Odd", "ODD", None, "  ", "\\N", "Téstish"]
    rows = {"drivers": (list(enumerate(drivers)), nationality),
            "constructors": ([(1, "TESTISH"), (2, "testish")], nationality),
            "circuits": ([(1, "A\t\nland", "Old  Town", "Ring"), (2, "A land", "old town", "ring "), (3, "Testish", None, "ring")],
                         "circuit_id int, race_country string, location string, name string")}
    for name, (values, schema) in rows.items():
        write_full_refresh(spark, spark.createDataFrame(values, schema), layout.table(name))
    return layout


def test_variants_take_the_usual_spelling(spark, layout):
    got = {tuple(row) for row in conform_stored(spark, layout).collect()}
    assert got == {
        ("drivers", "nationality", " testish", "Testish", 1), ("drivers", "nationality", " Testish ", "Testish", 1),
        ("drivers", "nationality", "Odd", "ODD", 1), ("constructors", "nationality", "TESTISH", "Testish", 1),
        ("constructors", "nationality", "testish", "Testish", 1), ("circuits", "race_country", "A\t\nland", "A land", 1),
        ("circuits", "location", "Old  Town", "Old Town", 1), ("circuits", "location", "old town", "Old Town", 1),
        ("circuits", "name", "ring ", "ring", 1), ("circuits", "name", "Ring", "ring", 1)}
    stored = {row.id: row.nationality for row in read_table(spark, layout.table("drivers")).collect()}
    assert stored == {**dict.fromkeys(range(4), "Testish"), 4: "ODD", 5: "ODD", 6: None, 7: "  ", 8: "\\N", 9: "Téstish"}


def test_a_second_run_changes_nothing(spark, layout):
    conform_stored(spark, layout)
    assert conform_stored(spark, layout).count() == 0
