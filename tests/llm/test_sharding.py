"""Dealing texts out to shards, on small texts made up for these tests."""

import collections
import random
import zlib

import pytest

from orchard.llm.sharding import ROW_BYTES, assign_shards, longest_first, write_shards

SCHEMA = "doc_id long, text string, shard string, part string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    out = [(i, "x" * draw.randint(0, 400) + str(i), "clash", None) for i in range(900)]
    out += [(1000 + i, "copied", "clash", None) for i in range(120)]
    return out + [(2000, None, None, None), (2001, "", None, None), (None, "é😀" * 90, None, None), (7, "x7", "a", "b"), (7, "x7", "a", "b")]


def test_longest_first_levels_the_loads():
    assert longest_first([7, 5, 5, 4, 3], 2) == [0, 1, 1, 0, 1]
    assert longest_first([], 3) == [] and longest_first([4], 3) == [0]


def test_shards_are_level_keep_copies_together_and_number_their_rows(spark, rows):
    got = assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(7), n_shards=6).collect()
    size = lambda t: len((t or "").encode()) + ROW_BYTES
    assert collections.Counter((r.doc_id, r.size, r.text_crc32) for r in got) == collections.Counter((i, size(t), zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    load, slots, homes = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in got:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert len(load) == 6 and max(load.values()) - min(load.values()) < 0.01 * sum(load.values()) / 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_one_text_may_outweigh_a_shard(spark):
    rows = [(i, "the same long text " * 9, None, None) for i in range(60)] + [(100 + i, f"{i}", None, None) for i in range(60)]
    got = assign_shards(spark.createDataFrame(rows, SCHEMA), n_shards=3).collect()
    assert len({r.shard for r in got if r.doc_id < 100}) == 1
    assert {r.shard for r in got} == {0, 1, 2}


def test_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_written_shards_keep_all_rows_and_columns(spark, rows, scratch):
    docs = spark.createDataFrame(rows, SCHEMA)
    name = write_shards(docs, f"{scratch}/shards", n_shards=5)
    back = spark.read.parquet(f"{scratch}/shards")
    assert name == "shard_" and back.select(name).distinct().count() == 5
    assert collections.Counter(map(tuple, back.select(*docs.columns).collect())) == collections.Counter(rows)
