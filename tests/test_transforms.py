"""Column transforms, ranges and day labels on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import cast_column, parse_wallclock, project_schema, widen_ints
from orchard.functions.ranges import (DayRange, assign_day, filter_any_range, filter_condition,
                                      filter_numeric_range, filter_time_range)

TYPES = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("a.b", T.IntegerType()),
    T.StructField("t", T.ByteType()), T.StructField("sm", T.ShortType()), T.StructField("b", T.LongType()),
    T.StructField("dec", T.DecimalType(10, 2)), T.StructField("arr", T.ArrayType(T.IntegerType())),
    T.StructField("st", T.StructType([T.StructField("x", T.IntegerType())])),
    T.StructField("m", T.MapType(T.StringType(), T.IntegerType())),
])
TYPE_ROWS = [
    (-2**31, -2**31, -128, -32768, -2**63, decimal.Decimal("-99999999.99"), [-1], (-1,), {"k": -1}),
    (2**31 - 1, 2**31 - 1, 127, 32767, 2**63 - 1, decimal.Decimal("99999999.99"), [1], (1,), {"k": 1}),
    (None, None, None, None, None, None, None, None, None),
]


def test_widen_ints_changes_only_top_level_int(spark):
    df = spark.createDataFrame(TYPE_ROWS, TYPES)
    out = widen_ints(df)
    kinds = {f.name: f.dataType for f in out.schema.fields}
    assert kinds["i"] == T.LongType() and kinds["a.b"] == T.LongType()
    assert kinds["t"] == T.ByteType() and kinds["sm"] == T.ShortType()
    assert kinds["arr"] == T.ArrayType(T.IntegerType())
    assert kinds["st"] == TYPES["st"].dataType and kinds["m"] == TYPES["m"].dataType
    assert out.columns == df.columns
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_project_schema_orders_and_ignores_types(spark):
    df = spark.createDataFrame(TYPE_ROWS, TYPES)
    out = project_schema(df, "struct<b:string,i:string>")
    assert [(f.name, f.dataType) for f in out.schema.fields] == [("b", T.LongType()), ("i", T.IntegerType())]
    assert project_schema(df, "struct<dec:decimal(10,2),m:map<string,int>>").columns == ["dec", "m"]
    assert project_schema(df, "struct<>").columns == df.columns
    with pytest.raises(ValueError):
        project_schema(df, "struct<missing:int>")


def test_parse_wallclock_is_strict(spark):
    # Made-up payment texts, dirty on purpose.
    texts = ["2024-03-05 10:11:12", " 2024-03-05 10:11:12 ", "2024-03-05", "2024-03-05 10:11:12.5",
             "2024/03/05 10:11:12", "0000-00-00 00:00:00", "", "N/A", "null", "2024-02-30", "2024-3-5", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.p for r in df.select(parse_wallclock(F.col("s")).alias("p")).collect()]
    assert got[:4] == [dt.datetime(2024, 3, 5, 10, 11, 12)] * 2 + [dt.datetime(2024, 3, 5),
                                                                    dt.datetime(2024, 3, 5, 10, 11, 12, 500000)]
    assert got[4:] == [None] * 8


def test_cast_column_keeps_position(spark):
    df = spark.createDataFrame([(1, "2024-03-05", 7), (2, "junk", 8)], "id long, s string, n int")
    out = cast_column(df, "s", "timestamp_ntz")
    assert out.columns == ["id", "s", "n"] and out.schema["s"].dataType == T.TimestampNTZType()
    assert [r.s for r in out.orderBy("id").collect()] == [dt.datetime(2024, 3, 5), None]


BOUNDARY = [
    (1, "2024-02-27 23:59:59.999999", None), (2, "2024-02-28 00:00:00", "2024-02-28"),
    (3, "2024-02-28 23:59:59.999999", "2024-02-28"), (4, "2024-02-29 00:00:00", "2024-02-29"),
    (4, "2024-02-29 00:00:00", "2024-02-29"), (5, "2024-03-02 12:00:00", "2024-03-02"),
    (6, "2024-03-03 00:00:00", None), (7, None, None),
]


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "date", "string"])
@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_day_boundaries(spark, kind, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i, t) for i, t, _ in BOUNDARY], "id int, ts string")
        if kind == "date":
            df = df.withColumn("ts", F.substring("ts", 1, 10))
        if kind != "string":
            df = df.withColumn("ts", F.col("ts").cast(kind))
        got = sorted((r.id, r.dt) for r in
                     assign_day(df, [("ts", "2024-02-28", "2024-03-03")], time_zone=zone).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    if kind == "date":
        want = sorted((i, t[:10]) for i, t, _ in BOUNDARY if t and "2024-02-28" <= t[:10] < "2024-03-03")
    else:
        want = sorted((i, d) for i, _, d in BOUNDARY if d)
    assert got == want


TWO = [(1, "2024-01-01 10:00:00", "2024-01-01 12:00:00"), (2, "2024-01-01 11:00:00", "2024-01-03 09:00:00"),
       (3, "2023-12-20 00:00:00", "2024-01-02 08:00:00"), (4, "2024-01-02 00:00:00", None),
       (5, None, "2024-01-03 23:59:59"), (6, "2023-12-20 00:00:00", "2023-12-21 00:00:00"),
       (7, "2024-01-02 05:00:00", "2024-01-02 06:00:00")]
TWO_RANGES = [("created", "2024-01-01", "2024-01-03"), ("modified", "2024-01-02", "2024-01-04")]


def two_frame(spark):
    return spark.createDataFrame(TWO, "id int, created string, modified string").withColumns(
        {"created": F.col("created").cast("timestamp_ntz"), "modified": F.col("modified").cast("timestamp_ntz")})


def test_any_range_keeps_rows_once(spark):
    got = sorted(r.id for r in filter_any_range(two_frame(spark), TWO_RANGES).collect())
    assert got == [1, 2, 3, 4, 5, 7]


@pytest.mark.parametrize("overlap,want", [
    ("any", {"2024-01-01": [1, 2], "2024-01-02": [3, 4, 7], "2024-01-03": [2, 5]}),
    ("first", {"2024-01-01": [1, 2], "2024-01-02": [4, 7], "2024-01-03": [2, 5]}),
])
def test_two_column_days(spark, overlap, want):
    got: dict[str, list[int]] = {}
    for r in assign_day(two_frame(spark), TWO_RANGES, overlap=overlap).collect():
        got.setdefault(r.dt, []).append(r.id)
    assert {k: sorted(v) for k, v in got.items()} == want


def test_range_arguments_are_checked(spark):
    with pytest.raises(ValueError):
        DayRange.of("ts", "2024-03-08", "2024-03-05")
    with pytest.raises(ValueError):
        DayRange.of("ts", "2024-3-5", "2024-03-08")
    assert DayRange.of("ts", "2024-03-05", "2024-03-05").days() == []
    with pytest.raises(ValueError):
        assign_day(two_frame(spark), TWO_RANGES, key="created")


def test_numeric_range_and_condition(spark):
    df = spark.createDataFrame([(1, 20240309, 4, False), (2, 20240310, 4, None), (3, 20240316, 3, False),
                                (4, 20240317, 4, False), (5, None, None, False), (6, 0, 4, True)],
                               "id int, code int, status int, deleted boolean")
    assert sorted(r.id for r in filter_numeric_range(df, "code", 20240310, 20240317).collect()) == [2, 3]
    kept = filter_condition(df, "status = 4 AND NOT deleted")
    assert sorted(r.id for r in kept.collect()) == [1, 4]
    assert filter_condition(df, None).count() == 6 and filter_condition(df, "  ").count() == 6


def test_bounds_reach_the_parquet_scan(spark, scratch):
    path = scratch + "/t.parquet"
    two_frame(spark).write.parquet(path)
    plan = filter_time_range(spark.read.parquet(path), "created", "2024-01-01", "2024-01-03")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThanOrEqual(created" in text and "LessThan(created" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
