"""Finds which keys of a document (word runs, say) occur elsewhere, without gathering a frequent key's documents.

Keys are dealt out to groups of bounded size as compressed arrays. Of the documents that
have a key within one piece of the input only the first goes on to the key's group; what is
known of the others without looking further takes a way of its own, spread evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orchard.llm.words import give_back, mix, pack, unpack

_DEALT = "group long, settled boolean, keys binary, many binary, slot binary, ids binary"
_MET = "part long, keys binary, ids binary, n binary"


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and its length."""
    start = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return start, np.diff(start, append=len(keys))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different values among ``keys``, ascending. Sorting takes a fraction of the time of np.unique's hash table."""
    keys = np.sort(keys)
    return keys[runs(keys)[0]]


def find_matches(
    docs: DataFrame,
    pairs: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]],
    group_of: Callable[[np.ndarray], np.ndarray],
    n_groups: int,
    smaller_only: bool,
) -> DataFrame:
    """Keys of each document that another document has as well: (doc_id, keys), a row for each with any.

    ``pairs`` turns Arrow batches into pieces of (keys, ids), distinct and in order;
    ``group_of`` gives the group of each key, of ``n_groups``. With ``smaller_only`` a key counts only for
    documents that are not the one with the smallest doc_id among those that have it.
    """

    def packed(group: int, settled: bool, keys: np.ndarray, many: np.ndarray, ids: np.ndarray) -> tuple:
        own, slot = np.unique(ids, return_inverse=True)
        return group, settled, pack(keys, True), pack(many.astype(np.uint8)), pack(slot.astype(np.uint32)), pack(own.view(np.uint64), True)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in pairs(batches):
            if not len(keys):
                continue
            start, n = runs(keys)
            many = np.repeat(n > 1, n)
            first = np.zeros(len(keys), bool)
            first[start] = True
            settled = ~first if smaller_only else many
            group = group_of(keys[start])
            order = np.argsort(group, kind="stable")
            at, group = start[order], group[order]
            begin, n = runs(group)
            rows = [packed(int(group[a]), False, keys[at[a : a + k]], many[at[a : a + k]], ids[at[a : a + k]]) for a, k in zip(begin, n, strict=True)]
            if settled.any():
                rows.append(packed(int(group[int(ids[0]) % len(group)]), True, keys[settled], many[settled], ids[settled]))
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["group", "settled", "keys", "many", "slot", "ids"])
            del keys, ids, many, settled, order, rows
            give_back()

    def meet(group: pa.Table) -> pa.Table:
        found, open_ones = [], []
        for row in group.to_pylist():
            keys = unpack(row["keys"], np.uint64, True)
            ids = unpack(row["ids"], np.uint64, True)[unpack(row["slot"], np.uint32)].view(np.int64)
            (found if row["settled"] else open_ones).append((keys, ids, unpack(row["many"], np.uint8)))
        if open_ones:
            keys, ids, many = map(np.concatenate, zip(*open_ones, strict=True))
            open_ones.clear()  # the group is large, so its parts don't stay beside it
            order = np.argsort(keys, kind="stable")
            keys, ids, many = keys[order], ids[order], many[order]
            start, n = runs(keys)
            match = ids > np.repeat(np.minimum.reduceat(ids, start), n) if smaller_only else (np.repeat(n, n) > 1) & (many == 0)
            found.append((keys[match], ids[match], many[match]))
        keys, ids, _ = map(np.concatenate, zip(*found, strict=True))
        part = (mix(ids.view(np.uint64)) % np.uint64(n_groups)).astype(np.int64)
        order = np.lexsort((ids, part))
        keys, ids, part = keys[order], ids[order], part[order]
        rows = []
        for a, k in zip(*runs(part), strict=True):
            start, n = runs(ids[a : a + k])
            rows.append((int(part[a]), pack(keys[a : a + k]), pack(ids[a + start].view(np.uint64), True), pack(n.astype(np.uint32))))
        del keys, ids, part, order, found
        give_back()
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.binary()] * 3), strict=True)], ["part", "keys", "ids", "n"])

    def gather(part: pa.Table) -> pa.Table:
        give_back()
        rows = part.to_pylist()
        keys = np.concatenate([unpack(r["keys"], np.uint64) for r in rows])
        ids = np.concatenate([np.repeat(unpack(r["ids"], np.uint64, True), unpack(r["n"], np.uint32)) for r in rows]).view(np.int64)
        order = np.lexsort((keys, ids))
        keys, ids = keys[order], ids[order]
        new = (np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(ids, prepend=ids[:1]) != 0)
        keys, ids = keys[new], ids[new]
        start, _ = runs(ids)
        lists = pa.ListArray.from_arrays(np.append(start, len(ids)).astype(np.int32), keys.view(np.int64))
        return pa.table({"doc_id": ids[start], "keys": lists})

    met = docs.mapInArrow(deal, _DEALT).groupBy("group").applyInArrow(meet, _MET)
    return met.groupBy("part").applyInArrow(gather, "doc_id long, keys array<long>")
