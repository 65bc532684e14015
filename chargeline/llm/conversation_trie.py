"""Shared openings of conversations: a trie of all their prefixes, and what storing each once would save.

Conversations are sorted by the digests of their turns and cut into shards.  A shard holds its trie as balanced
parentheses: a node opens before its descendants and closes after them.  The depth after every parenthesis, with
the least depth of blocks of two, four and so on, gives each node's closing parenthesis; between the two lies its
subtree, whose conversations, leaves and savings are differences of running sums.

Only nodes on the first and the last path of a shard can go on in another one.  These spines are summed up by
node, after taking off what both sides of a cut have counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeline.llm.tasks import map_batches
from chargeline.session import bounded_broadcast, cut_lineage

DIGEST = 32  # characters of a turn's digest in a path
SHARD_TURNS = 500_000  # about the most turns in one shard, unless a conversation has more
PARTIAL = pa.schema([
    ("key", pa.string()), ("parent_key", pa.string()), ("shard", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.string()),
    ("first_path", pa.string()), ("last_path", pa.string()), ("last_words", pa.list_(pa.int64()))])
PARTIAL_DDL = ("key string, parent_key string, shard long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
               "n_leaves long, saved_tokens long, ends string, first_path string, last_path string, last_words array<long>")
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def closing(depths: np.ndarray) -> np.ndarray:
    """For nodes in the order in which they open: how many nodes their subtrees have, themselves included."""
    n = len(depths)
    opens = 2 * np.arange(n) - depths  # a node opens after all before it opened, and all but its ancestors closed
    steps = np.full(2 * n, -1, np.int64)
    steps[opens] = 1
    least = [np.cumsum(steps)]
    while len(least[-1]) > 1:
        even = np.append(least[-1], np.iinfo(np.int64).max) if len(least[-1]) % 2 else least[-1]
        least.append(np.minimum(even[0::2], even[1::2]))
    # Up through ever larger blocks to the first that gets down to the node's own depth, then down to the place.
    at, level, looking = opens + 1, np.full(n, -1), np.ones(n, bool)
    for k, block in enumerate(least):
        odd = looking & (at % 2 == 1)
        found = odd & (block[np.minimum(at, len(block) - 1)] <= depths) & (at < len(block))
        level[found] = k
        looking &= ~found
        at = np.where(looking, (at + 1) // 2, at)
    for k in range(len(least) - 1, 0, -1):
        here = level == k
        left = at[here] * 2
        at[here] = np.where(least[k - 1][left] <= depths[here], left, left + 1)
        level[here] = k - 1
    return (at - opens + 1) // 2


def least_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least value of each range, from two overlapping ranges whose lengths are powers of two."""
    out, level = np.empty(len(start), values.dtype), np.log2(end - start).astype(np.int64)
    for k in range(int(level.max()) + 1):
        some = level == k
        out[some] = np.minimum(values[start[some]], values[end[some] - (1 << k)])
        values = np.minimum(values[: -(1 << k)], values[1 << k :]) if len(values) > 1 << k else values
    return out


def _keys(path: str) -> list[str]:
    """A digest for each node on a path, from the root."""
    state, keys = hashlib.md5(), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(state.hexdigest())
        state.update(path[at : at + DIGEST].encode())
    return keys


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many turns two paths share from their start."""
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    return n if same.all() else int(same.argmin())


def _turns(path: str) -> np.ndarray:
    return np.frombuffer(path.encode(), f"S{DIGEST}")


def shard_nodes(shard: int, ids: np.ndarray, paths: list[str], words: list[np.ndarray]) -> pa.RecordBatch:
    """All nodes of a shard's conversations, which are sorted by path and then by id, and one row with its first and last path."""
    turns = [_turns(p) for p in paths]
    shared = np.array([-1, *map(_common, turns[:-1], turns[1:])])
    length = np.array([len(t) for t in turns])
    new = length - shared  # nodes that a conversation adds; the first one adds the root too
    last = np.cumsum(new) - 1  # node at which each conversation ends: that of the one before if it adds none
    depths = np.arange(new.sum()) - np.repeat(last - length, new)
    weights = np.concatenate([np.concatenate([[0], w])[s + 1 :] for w, s in zip(words, shared, strict=True)]).astype(np.int64)

    size = closing(depths)
    node = np.arange(len(depths))
    total = lambda values: (sums := np.concatenate([[0], np.cumsum(values)]))[node + size] - sums[node]
    n_convs = total(np.bincount(last, minlength=len(node)))
    smallest = np.full(len(node), np.iinfo(np.int64).max)
    np.minimum.at(smallest, last, ids)
    smallest = least_between(smallest, node, node + size)
    by_depth = np.sort(depths * len(node) + node)
    parent = by_depth[np.searchsorted(by_depth, (depths[1:] - 1) * len(node) + node[1:]) - 1] % len(node)
    parent = np.concatenate([[-1], parent])
    out = {"conv_id": smallest, "depth": depths, "parent_conv_id": np.where(parent < 0, 0, smallest[parent]), "n_convs": n_convs,
           "n_children": np.bincount(parent[1:], minlength=len(node)), "n_leaves": total(size == 1), "saved_tokens": total((n_convs - 1) * weights)}

    keys: list = [None] * len(node)
    for path in {0, len(paths) - 1}:
        at = int(last[path])
        for key in reversed(_keys(paths[path])):
            keys[at] = key
            at = int(parent[at])
    ends, texts = [None if k else EMPTY for k in keys], list(map(str, ids.tolist()))
    starts = np.flatnonzero(np.diff(last, prepend=-1))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(last)], strict=True):
        text, at = ",".join(texts[a:b]), int(last[a])
        ends[at] = text if keys[at] else hashlib.sha256(text.encode()).hexdigest()
    out |= {"key": keys, "parent_key": [keys[p] if p >= 0 else None for p in parent.tolist()], "ends": ends}
    columns = [pa.array(out[f.name], f.type) if f.name in out else pa.array([shard] * len(node)) if f.name == "shard" else pa.nulls(len(node), f.type) for f in PARTIAL]
    edge = {"shard": shard, "first_path": paths[0], "last_path": paths[-1], "last_words": words[-1].tolist()}
    return pa.concat_batches([pa.RecordBatch.from_arrays(columns, schema=PARTIAL), pa.RecordBatch.from_pylist([edge], PARTIAL)])


EMPTY = hashlib.sha256(b"").hexdigest()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns, shard = [], 0, 0

    def build() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        words = rows["words"].combine_chunks()
        return shard_nodes((rows["part"][0].as_py() << 32) + shard, rows["conv_id"].to_numpy(), rows["path"].to_pylist(),
                           np.split(words.flatten().to_numpy(), words.offsets.to_numpy()[1:-1] - words.offsets[0].as_py()))

    for batch in batches:
        if len(batch):
            held.append(batch)
            turns += len(batch) + len(batch.column("words").flatten())
        if turns > SHARD_TURNS:
            yield build()
            held, turns, shard = [], 0, shard + 1
    if held:
        yield build()


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the nodes that both sides of a cut between two shards have."""
    for batch in batches:
        rows = []
        for before, after, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            common = _common(_turns(before), _turns(after))
            saved = np.cumsum([0, *words[:common]][::-1])[::-1].tolist()
            leaf = -(len(before) == common * DIGEST)  # the next shard repeats this leaf, or goes on below it
            rows += [{"key": key, "n_convs": 0, "n_children": -(depth < common), "n_leaves": leaf, "saved_tokens": saved[depth]}
                     for depth, key in enumerate(_keys(before[: common * DIGEST]))]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.string()), *((c, pa.int64()) for c in SUMS)]))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's ids, whose parts come one after the other."""
    key, state, done = None, None, []
    for batch in batches:
        for k, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if k != key:
                done += [(key, state.hexdigest())] if state else []
                key, state = k, hashlib.sha256()
            else:
                state.update(b",")
            state.update(text.encode())
    done += [(key, state.hexdigest())] if state else []
    yield pa.RecordBatch.from_pydict({"key": [d[0] for d in done], "ends_sha256": [d[1] for d in done]}, pa.schema([("key", pa.string()), ("ends_sha256", pa.string())]))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (digests of the turns in order) and ``words`` (of each turn) of every conversation.

    Texts themselves are only sorted, never gathered; a conversation's digests are one row.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turn = F.struct(F.row_number().over(order).alias("at"), F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("digest"),
                    F.regexp_count("text", F.lit(r"[^ \t-\r]+")).cast("long").alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text")).select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    rows = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.words").alias("words"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per distinct beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by ``turn`` (null first), then role
    and text; null roles and texts are empty ones, and repeated rows are turns of their own.  ``conversations`` may name
    further ``conv_id`` that have no turns.  Rows without a ``conv_id`` are left out; no conversations give no rows.

    ``conv_id`` is the smallest conversation that begins so, ``n_convs`` their number, ``depth`` the number of
    turns and ``parent_conv_id`` the ``conv_id`` of the beginning that is one turn shorter.  ``n_children`` are the ways
    to go on, ``n_leaves`` the beginnings below that nothing follows.  ``saved_tokens`` are the words that need not be
    stored again if each beginning is stored once.  ``ends_sha256`` digests the ids of conversations that end here.
    """
    paths = conversation_paths(turns, conversations)
    paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select(F.spark_partition_id().alias("part"), "conv_id", "path", "words")
    rows = cut_lineage(map_batches(paths, _shards, PARTIAL_DDL))
    nodes, spines = rows.where("depth is not null and key is null"), rows.where("depth is not null and key is not null")

    # One row per shard, so this window is as small as the list of files.
    cuts = rows.where("first_path is not null").select("last_path", F.lead("first_path").over(Window.orderBy("shard")).alias("next_path"), "last_words")
    twice = map_batches(cuts.where("next_path is not null"), _counted_twice, "key string, n_convs long, n_children long, n_leaves long, saved_tokens long")
    ends = map_batches(spines.where("ends is not null").repartition("key").sortWithinPartitions("key", "shard").select("key", "ends"), _hash_ends, "key string, ends_sha256 string")
    merged = spines.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in SUMS))
    merged = cut_lineage(merged.join(ends, "key", "left"))
    smallest = bounded_broadcast(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent")))
    every = nodes.withColumnRenamed("ends", "ends_sha256").select("parent_key", "conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256").unionByName(
        merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY))).drop("key"), allowMissingColumns=True)
    return every.join(smallest, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"), *SUMS, "ends_sha256")
