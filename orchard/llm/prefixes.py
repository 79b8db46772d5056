"""The prefix trie of conversations: which opening turns are shared, by how many, and what sharing them saves.

Conversations are first grouped by the digests of successive blocks of BLOCK_TURNS turns, so that
copies and common openings come down to one row per distinct block. Only in blocks where
siblings diverge are turn boundaries looked at one by one; a block without siblings has the same
conversations at all of its turns.

A node of the trie is known by the digest of all turns up to it: 128 bits, in two columns.
What a node sums up over its subtree is passed along as sums over its conversations: each node
belongs to the smallest conversation through it, and a conversation carries the total of its own nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.components import stored
from orchard.llm.mixing import WORD

BLOCK_TURNS = 4
#: Conversation ids that share all but this many bits are joined to one text before hashing.
RUN_BITS = 16
_KEY = ("key1", "key2")
_PARENT = ("parent1", "parent2")


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of each conversation: (conv_id, key1, key2, parent1, parent2, turns).

    The keys stand for all turns up to the end of the block and up to its start. Each turn adds a
    hash of its place and content to them, so a running sum over the turns gives them.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    words = F.regexp_count(empty("text"), F.lit(WORD)).cast("long")
    contents = [F.xxhash64(F.lit(seed), empty("role"), empty("text")).alias(f"content{seed}") for seed in (1, 2)]
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", words.alias("words"), *contents)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content1", "content2")
    known = known.withColumn("depth", F.row_number().over(order))
    for seed in (1, 2):
        known = known.withColumn(f"own{seed}", F.xxhash64(F.lit(seed), "depth", f"content{seed}"))
    for seed in (1, 2):
        known = known.withColumn(f"key{seed}", F.bit_xor(f"own{seed}").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    turn = F.struct("depth", "words", *_KEY, *(F.col(f"key{s}").bitwiseXOR(F.col(f"own{s}")).alias(f"parent{s}") for s in (1, 2)))
    block = F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")
    blocks = known.groupBy("conv_id", block).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    last, first = F.element_at("turns", -1), F.element_at("turns", 1)
    return blocks.select("conv_id", "block", *(last[k].alias(k) for k in _KEY), *(first[k].alias(k) for k in _PARENT), "turns")


def _nodes(blocks: DataFrame, sums: tuple[str, ...] = ()) -> DataFrame:
    """The node of each distinct prefix: (key, parent, depth, words, n_convs, conv_id) and totals of the columns ``sums``."""
    merged = lambda n: [F.sum(n).alias("n_convs"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums)]
    distinct = blocks.groupBy(*_KEY, *_PARENT, "turns").agg(*merged(F.lit(1)))
    alone = distinct.groupBy(*_PARENT).agg(F.count("*").alias("siblings"), *(F.min(k).alias(k) for k in _KEY)).where("siblings = 1")
    distinct = distinct.join(alone.select(*_KEY, F.lit(True).alias("alone")), [*_KEY], "left")
    turns = distinct.select("alone", "n_convs", "conv_id", *sums, F.inline("turns"))
    columns = [*_KEY, *_PARENT, "depth", "words"]
    diverging = turns.where("alone is null").groupBy(*columns).agg(*merged("n_convs"))
    return turns.where("alone").select(*diverging.columns).union(diverging)


def _root(members: DataFrame, sums: tuple[str, ...] = ()) -> DataFrame:
    """The node above all first turns; none if there is no conversation."""
    zero = F.lit(0).cast("long")
    made = members.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums)).where("n_convs > 0")
    none = F.lit(None).cast("long")
    return made.select(zero.alias("key1"), zero.alias("key2"), none.alias("parent1"), none.alias("parent2"), F.lit(0).alias("depth"), zero.alias("words"), "n_convs", "conv_id", *sums)


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each key, put end to end in the order of the rows, which have equal keys together."""
    key, digest = None, None
    made = lambda done: pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], ["key1", "key2", "ends_sha256"])
    for batch in batches:
        done = []
        for *own, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = own, hashlib.sha256()
            digest.update(piece.encode())
        if done:
            yield made(done)
    if key is not None:
        yield made([(*key, digest.hexdigest())])


def _ends(members: DataFrame) -> DataFrame:
    """Hash of the conversations that end at each key: their ids, ascending, joined by commas.

    Runs of neighbouring ids become texts wherever they are; a hash takes its node's texts one
    after another, so that no node's conversations are held together.
    """
    run = F.shiftright("conv_id", RUN_BITS).alias("run")
    runs = members.groupBy(*_KEY, run).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece"))
    runs = runs.repartition(*_KEY).sortWithinPartitions(*_KEY, "run").select(*_KEY, "piece")
    return runs.mapInArrow(_hash_pieces, "key1 long, key2 long, ends_sha256 string")


def _keyed(column: str) -> list[Column]:
    return [F.col(k).alias(f"{column}{k[-1]}") for k in _KEY]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of all conversations, one for each distinct sequence of opening turns.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are ordered by turn,
    null first; equal numbers are ordered by content. Null role and text count as empty; turns
    without conv_id belong to no conversation. ``conversations`` may name further ones (conv_id)
    that have no turns. Other columns are not read. Without any conversation there is no node.

    Returns conv_id (the smallest one that starts so), depth, parent_conv_id (null at the
    root), n_convs, n_children, n_leaves (nodes without children in the subtree), saved_tokens
    (words that need not be processed again if the subtree's shared turns are kept) and
    ends_sha256 (hash of the conversations that end here).
    """
    blocks = stored(_blocks(turns))
    members = blocks.groupBy("conv_id").agg(*(F.max_by(k, "block").alias(k) for k in _KEY))
    if conversations is not None:
        zero = F.lit(0).cast("long")
        more = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(members, "conv_id", "left_anti")
        members = members.union(more.select("conv_id", zero, zero))
    members = stored(members)

    nodes = _nodes(blocks).union(_root(members))
    children = nodes.where("depth > 0").groupBy(*_PARENT).agg(F.count("*").alias("n_children")).select(F.col("parent1").alias("key1"), F.col("parent2").alias("key2"), "n_children")
    downwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = F.sum((F.col("n_convs") - 1) * F.col("words")).over(downwards)
    own = nodes.join(children, [*_KEY], "left").fillna(0, ["n_children"]).withColumn("below", below)
    own = stored(own.select(*_KEY, *_PARENT, "depth", "conv_id", "n_convs", "n_children", "below"))

    totals = own.groupBy("conv_id").agg(F.max("below").alias("saved"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))
    sums = ("saved", "leaves")
    carried = lambda rows: rows.join(totals, "conv_id", "left").fillna(0, list(sums))
    summed = _nodes(carried(blocks), sums).union(_root(carried(members), sums)).select(*_KEY, *sums)
    own = own.join(totals.select("conv_id", F.col("saved").alias("own_saved")), "conv_id").join(summed, [*_KEY])

    parents = own.select(*_keyed("parent"), F.col("conv_id").alias("parent_conv_id"))
    rows = own.join(parents, [*_PARENT], "left").join(_ends(members), [*_KEY], "left")
    saved = F.col("saved") - F.col("own_saved") + F.col("below")
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    return rows.select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", F.col("n_children").cast("long"), F.col("leaves").alias("n_leaves"), saved.alias("saved_tokens"), ends.alias("ends_sha256"))
