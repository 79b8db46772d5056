"""Published exports show complete days only; erased persons leave no trace in the files. All rows are made up."""

from __future__ import annotations

import pytest

from orchard.operators.fs import HadoopFS, join
from orchard.plans.daily import export_daily, read_daily
from orchard.plans.publish import erase_persons, publish_complete_days

DAYS = ["2024-01-01", "2024-01-02", "2024-01-03"]


@pytest.fixture
def export(spark, scratch):
    rows = [(1, "ann", "note", DAYS[0]), (1, "ann", "note", DAYS[0]), (2, "bob", None, DAYS[0]), (3, None, "x", DAYS[1]), (4, "bob", "y", DAYS[2])]
    source = spark.createDataFrame(rows, "id long, who string, note string, t string").selectExpr("id", "who", "note", "cast(t as timestamp_ntz) t")
    export_daily(source, [("t", DAYS[0], "2024-01-04")], scratch, "days")
    return scratch


def test_days_come_and_go_with_their_marker(spark, export):
    fs, shown = HadoopFS(spark, export), lambda: sorted(r.id for r in spark.table("published_days").collect())
    fs.delete(join(export, "days/dt=2024-01-02/_SUCCESS"))
    assert publish_complete_days(spark, export, "days", "published_days") == [DAYS[0], DAYS[2]]
    assert shown() == [1, 1, 2, 4] and dict(spark.table("published_days").dtypes)["dt"] == "date"
    fs.touch(join(export, "days/dt=2024-01-02/_SUCCESS"))
    fs.delete(join(export, "days/dt=2024-01-03/_SUCCESS"))
    publish_complete_days(spark, export, "days", "published_days")
    assert shown() == [1, 1, 2, 3]
    with pytest.raises(ValueError):
        publish_complete_days(spark, export, "nothing", "published_days")


def test_only_days_of_erased_persons_are_rewritten(spark, export):
    fs = HadoopFS(spark, export)
    files = lambda: {f.path: f.mtime_ms for f in fs.list_files(join(export, "days"))}
    before, asked = files(), spark.createDataFrame([("ann",), ("ann",), (None,), ("eve",)], "who string")
    assert erase_persons(spark, export, "days", asked, "who", ["who", "note"]) == [DAYS[0]]
    after = files()
    assert {p for p in before if DAYS[0] not in p} == {p for p in after if DAYS[0] not in p}
    assert not {p for p in before if DAYS[0] in p and p.endswith(".orc")} & set(after)
    assert sorted(((r.id, r.who, r.note) for r in read_daily(spark, export, "days", DAYS).collect()), key=str) == [
        (1, None, None), (1, None, None), (2, "bob", None), (3, None, "x"), (4, "bob", "y")]
    assert erase_persons(spark, export, "days", asked, "who", ["who", "note"]) == [] and files() == after
