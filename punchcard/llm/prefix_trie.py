"""The prefix trie of conversations, built from vertical bitmaps.

Conversations that open with the same turns share those turns in training and
serving alike. A node of the trie is one distinct sequence of first turns; its
members are the conversations that begin with it.

* **Shards.** Conversations are dealt to shards by range of their id, some
  thousands each. A shard keeps, for each position and turn, the set of its
  conversations with that turn there, as a bitmap. Walking depth-first, a
  node's bitmap is intersected with the turns that follow it; each non-empty
  result is a child.
* **Merging.** A node found in several shards has the same path there: a hash
  of all its turns. Members are summed by path, so an opening that a third of
  all conversations share costs one row per shard.
* **Subtrees.** Every distinct node belongs to the shard of its smallest
  member, which also holds all nodes above it. That shard adds what must count
  once; sums over a subtree are then sums over shards, whatever the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.mixing import word_count
from punchcard.plans.workspace import stored

#: Most conversations of a shard, which is the length of its bitmaps, and turns after which no other is added.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 200_000

ROOT = b""
_NODES = pa.schema([
    ("shard", pa.int64()), ("path", pa.binary()), ("above", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()),
    ("first", pa.int64()), ("members", pa.int64()), ("ends", pa.list_(pa.int64())),
])
_NODE_COLUMNS = "shard long, path binary, above binary, depth long, words long, first long, members long, ends array<long>"


def _bits(bitmap: int) -> Iterator[int]:
    """Places of the bits set, ascending."""
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Nodes of the trie of some conversations, given ascending ids and each one's turns as (key, words).

    Yields path, path above, depth, words of the last turn, smallest member,
    members, and the ids of the members that end there.
    """
    postings: dict[tuple[int, bytes], int] = {}
    for place, own in enumerate(turns):
        for position, (key, _) in enumerate(own):
            postings[position, key] = postings.get((position, key), 0) | 1 << place
    ending = [0] * (max(map(len, turns), default=0) + 1)
    for place, own in enumerate(turns):
        ending[len(own)] |= 1 << place
    waiting = [(ROOT, None, 0, 0, (1 << len(ids)) - 1)]
    while waiting:
        path, above, depth, words, members = waiting.pop()
        ends = members & ending[depth]
        first = (members & -members).bit_length() - 1
        yield path, above, depth, words, ids[first], members.bit_count(), [ids[i] for i in _bits(ends)]
        going = members ^ ends
        while going:
            key, words = turns[(going & -going).bit_length() - 1][depth]
            child = going & postings[depth, key]
            going ^= child
            waiting.append((hashlib.blake2b(path + key, digest_size=16).digest(), path, depth + 1, words, child))


def _shards(most: int):
    """Nodes of each shard of at most ``most`` conversations, cut from rows in the order of conversation and turn."""

    def nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> pa.RecordBatch:
        rows = ((ids[0], *node) for node in shard_nodes(ids, turns))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _NODES, strict=True)], schema=_NODES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, turns, seen = [], [], 0
        for batch in batches:
            for conversation, key, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not ids or conversation != ids[-1]:
                    if len(ids) == most or seen > SHARD_TURNS:
                        yield nodes(ids, turns)
                        ids, turns, seen = [], [], 0
                    ids.append(conversation)
                    turns.append([])
                if key is not None:
                    turns[-1].append((key, words))
                    seen += 1
        if ids:
            yield nodes(ids, turns)

    return run


def _subtrees(shard: pa.Table) -> pa.Table:
    """A shard's part in the sums over each node's subtree, and the parents of the nodes that belong to it."""
    shard = shard.sort_by([("depth", "descending")]).combine_chunks()
    names = ["path", "above", "own", "leaf", "words", "members", "first_of_all"]
    rows = list(zip(*(shard.column(c).to_pylist() for c in names), strict=True))
    place = {row[0]: i for i, row in enumerate(rows)}
    children, leaves, saved, parents = [0] * len(rows), [0] * len(rows), [0] * len(rows), [None] * len(rows)
    for i, (_, above, own, leaf, words, members, _) in enumerate(rows):
        leaves[i] += own and leaf
        saved[i] += (members - own) * words
        if above is not None:
            parent = place[above]
            children[parent] += own
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
            if own:
                parents[i] = rows[parent][-1]
    sums = {"n_children": children, "n_leaves": leaves, "saved_tokens": saved, "parent_conv_id": parents}
    return pa.table({
        "conv_id": shard.column("first_of_all"), "depth": shard.column("depth"), "n_convs": shard.column("members"),
        **{name: pa.array([None if v is None else int(v) for v in values], pa.int64()) for name, values in sums.items()},
    })


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD_CONVERSATIONS
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` and, apart from them, the conversations that end at each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    turns go in the order of ``turn``, null first. Two turns are the same if
    role and text are; a null one counts as empty. Of turns with the same
    number, repeated rows included, each counts, in an order that depends on
    role and text alone. ``conversations`` may name further ``conv_id`` values,
    which count even without a turn. Rows with a null ``conv_id`` are left out,
    other columns are ignored, and without rows there is no node at all.

    Nodes are named by ``conv_id``, their smallest member, and ``depth``; the
    root has depth 0. They have ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree, the node itself included) and ``saved_tokens``: the words that are
    spared if each turn of the subtree is kept once instead of per member.

    The second table has ``conv_id`` and ``depth`` of the node, ``part`` and
    ``ends``: ascending ids, all below those of the node's next ``part``.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", key.alias("key"), word_count("text").alias("words")
    )
    if conversations is not None:
        known = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
        none = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields[1:]]
        rows = rows.unionByName(known.distinct().select("conv_id", *none))
    in_order = stored(rows).repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "key")
    nodes = stored(in_order.select("conv_id", "key", "words").mapInArrow(_shards(shard), _NODE_COLUMNS))

    merged = nodes.groupBy("path").agg(
        F.min("first").alias("first_of_all"), F.sum("members").alias("of_all"), F.sum(F.size("ends")).alias("ending")
    )
    placed = stored(nodes.join(merged, "path"))
    own = F.col("first") == F.col("first_of_all")
    parts = placed.select(
        "shard", "path", "above", "depth", "words", "members", "first_of_all",
        own.cast("int").alias("own"), (F.col("ending") == F.col("of_all")).cast("int").alias("leaf"),
    ).groupBy("shard").applyInArrow(
        _subtrees,
        "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, parent_conv_id long",
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    trie = parts.groupBy("conv_id", "depth").agg(F.max("parent_conv_id").alias("parent_conv_id"), *sums)
    ends = placed.where(F.size("ends") > 0).select(F.col("first_of_all").alias("conv_id"), "depth", F.col("shard").alias("part"), "ends")
    return trie, ends


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from rows in the order of node and part."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conversation, depth, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids = ",".join(map(str, ends)).encode()
            if (conversation, depth) == node:
                digest.update(b"," + ids)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (conversation, depth), hashlib.sha256(ids)
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``ends_sha256``: the SHA-256 of a node's ids in decimal, comma-joined, in hexadecimal.

    ``ends`` is the second table of ``prefix_trie``. Ids stream through the
    hash part by part, so a node may have any number of them.
    """
    in_order = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return in_order.select("conv_id", "depth", "ends").mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
