"""The prefix trie of conversations that branch off from others.

A branch is stored as a reference to the first turns of a base conversation and
its own later turns. This module finds every distinct beginning of the rebuilt
conversations, which is where a cache of model states can be shared, without
ever rebuilding a text.

A sequence of turns has a fingerprint: the value of a polynomial whose
coefficients are the turns' digests, modulo a prime. Fingerprints of two
sequences combine into that of both joined. So running products over the stored
turns give the fingerprint of any head and any tail, and a branch needs only the
product of its base's head and its own tail. Turns are sorted over all tasks, and
each task hands on the product of the conversation that it breaks off in, so that
a conversation of any length is spread out.

Conversations with the same fingerprint at the same depth share a node. Each of
them refers to a stored turn, and a node is accepted only if all those turns are
equal; as that holds at every depth, so are the whole beginnings.

The conversation with the smallest id owns a node. What one owns is a chain from
some depth to its end, which turns sums over subtrees into plain sums over the
members of a node: no step walks down the trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch

_PRIME = (1 << 127) - 1
_BASE = int.from_bytes(sha256(b"turn").digest()[:15], "big")
_BASE_INVERSE = pow(_BASE, -1, _PRIME)

#: Most turns that a branch may take from its base.
MOST_SHARED = 5
#: Turns of a conversation that meet its branch data in one task.
_BLOCK = 1024
#: Nodes with so large a share of all nodes below them are joined by broadcast; there are few of them by count.
_MOST_HOT = 10_000
_CHUNK = 50_000
_NODE = ["depth", "node_low", "node_high"]


def _numbers(rows: pa.RecordBatch, name: str) -> list[int]:
    """128-bit numbers from the columns of their two halves."""
    halves = np.column_stack([rows[f"{name}_low"].to_numpy(), rows[f"{name}_high"].to_numpy()]).tobytes()
    return [int.from_bytes(halves[i:i + 16], "little") for i in range(0, len(halves), 16)]


def _halves(name: str, numbers: list[int]) -> dict[str, np.ndarray]:
    parts = np.frombuffer(b"".join(n.to_bytes(16, "little") for n in numbers), np.int64).reshape(-1, 2)
    return {f"{name}_low": parts[:, 0], f"{name}_high": parts[:, 1]}


def joined(left: int, right: int, right_turns: int) -> int:
    """Fingerprint of two sequences in a row."""
    return (left * pow(_BASE, right_turns, _PRIME) + right) % _PRIME


def turn_digest(role: bytes, text: bytes) -> int:
    return int.from_bytes(blake2b(len(role).to_bytes(8, "little") + role + text, digest_size=15).digest(), "little")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        role, text = (batch[name].cast(pa.large_string()).fill_null("") for name in ("role", "text"))
        digests = [turn_digest(r, t) for r, t in zip(role.cast(pa.large_binary()).to_pylist(),
                                                     text.cast(pa.large_binary()).to_pylist())]
        yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], "turn": batch["turn"], **_halves("turn", digests),
                                          "chars": pc.utf8_length(text).cast(pa.int64())})


def _running_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position, fingerprint and characters of each conversation up to each turn, within one task."""
    part, current, position, value, total = TaskContext.get().partitionId(), None, 0, 0, 0
    for batch in batches:
        positions, values, totals = [], [], []
        for conv, turn, chars in zip(batch["conv_id"].to_pylist(), _numbers(batch, "turn"), batch["chars"].to_pylist()):
            if conv != current:
                current, position, value, total = conv, 0, 0, 0
            position, value, total = position + 1, (value * _BASE + turn) % _PRIME, total + chars
            positions.append(position)
            values.append(value)
            totals.append(total)
        columns = {name: batch[name] for name in ("conv_id", "turn_low", "turn_high", "chars")}
        yield pa.RecordBatch.from_pydict({
            "part": np.full(len(batch), part), "position": pa.array(positions, pa.int64()), **_halves("value", values),
            "total": pa.array(totals, pa.int64()), **columns})


def _continued(before: dict[int, tuple]):
    """Add what earlier tasks found of the conversation that a task goes on with."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, conv = batch["part"].to_numpy(), batch["conv_id"].to_numpy()
            position, total = batch["position"].to_numpy().copy(), batch["total"].to_numpy().copy()
            values = None
            for part in np.unique(parts):
                owner, turns, value, chars = before.get(int(part), (None, 0, 0, 0))
                rows = np.flatnonzero((parts == part) & (conv == owner)) if owner is not None else ()
                if len(rows):
                    values = values or _numbers(batch, "value")
                    for row in rows:
                        values[row] = joined(value, values[row], int(position[row]))
                    position[rows] += turns
                    total[rows] += chars
            new = {name: batch[name] for name in batch.schema.names} | {"position": position, "total": total}
            yield pa.RecordBatch.from_pydict(new | _halves("value", values) if values else new)

    return add


def _ordered_turns(conversations: DataFrame, scratch: Scratch) -> DataFrame:
    """Every stored turn with its position and the fingerprint of its conversation up to there."""
    turns = scratch.save(conversations.where("conv_id is not null")
                         .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 F.col("role").cast("string"), F.col("text").cast("string"))
                         .mapInArrow(_digests, "conv_id long, turn long, turn_low long, turn_high long, chars long"))
    order = ["conv_id", "turn", "turn_high", "turn_low"]
    schema = ("part long, position long, value_low long, value_high long, total long, "
              "conv_id long, turn_low long, turn_high long, chars long")
    products = scratch.save(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                            .mapInArrow(_running_products, schema))
    last = products.groupBy("part").agg(F.max(F.struct("conv_id", "position", "value_low", "value_high", "total")).alias("row"))
    before, state = {}, (None, 0, 0, 0)
    for part, row in sorted(last.collect()):
        before[part] = state
        value = int.from_bytes(np.array([row.value_low, row.value_high]).tobytes(), "little")
        if row.conv_id == state[0]:
            state = (row.conv_id, state[1] + row.position, joined(state[2], value, row.position), state[3] + row.total)
        else:
            state = (row.conv_id, row.position, value, row.total)
    return products.mapInArrow(_continued(before), schema)


def _branches(turns: DataFrame, base: Column, shared: Column) -> DataFrame:
    """For each conversation the turns that it takes from its base and where its own turns go on."""
    first = F.when(F.col("position") <= MOST_SHARED, F.struct(
        "position", "value_low", "value_high", "total", "turn_low", "turn_high", "chars"))
    stored = turns.groupBy("conv_id").agg(F.max("position").alias("length"), F.max("total").alias("chars"),
                                          F.sort_array(F.collect_list(first)).alias("head"))
    bases = stored.select(F.col("conv_id").alias("base"), F.col("head").alias("base_head"))
    taken = F.slice(F.coalesce("base_head", F.slice("head", 1, 0)), F.lit(1), F.col("shared"))
    return (stored.withColumns({"base": base, "shared": shared.cast("int")}).join(bases, "base", "left")
            .withColumns({"taken": taken, "own": F.when(F.col("shared") > 0, F.get("head", F.col("shared") - 1))})
            .withColumns({"branch": F.get("taken", F.size("taken") - 1),
                          "own_turns": F.greatest(F.col("length") - F.col("shared"), F.lit(0))})
            .select("conv_id", "length", "shared", "taken", "own_turns", F.size("taken").alias("taken_turns"),
                    *[F.coalesce(f"{row}.{c}", F.lit(0)).alias(f"{row}_{c}")
                      for row in ("branch", "own") for c in ("value_low", "value_high", "total")],
                    (F.coalesce("branch.total", F.lit(0)) + F.when(F.col("own_turns") > 0, F.col("chars") - F.coalesce(
                        "own.total", F.lit(0))).otherwise(0)).alias("all_chars")))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node and parent node of each turn of the rebuilt conversations."""
    for batch in batches:
        nodes, parents = [], []
        for value, turn, branch, own, after in zip(*(_numbers(batch, name) for name in ("value", "turn", "branch", "own")),
                                                   batch["after"].to_pylist()):
            # The product of the own tail is what is left of the running product without the own head.
            node = joined(branch - own, value, after) if after else value
            nodes.append(node)
            parents.append((node - turn) * _BASE_INVERSE % _PRIME)
        kept = {name: batch[name] for name in ("conv_id", "depth", "turn_low", "turn_high", "chars", "before", "ends")}
        yield pa.RecordBatch.from_pydict(kept | _halves("node", nodes) | _halves("parent", parents))


def _members(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for each conversation and depth, from the root at depth 0."""
    zero = F.lit(0).cast("long")
    root = branches.select(
        "conv_id", zero.alias("depth"), zero.alias("value_low"), zero.alias("value_high"), zero.alias("turn_low"),
        zero.alias("turn_high"), zero.alias("chars"), zero.alias("before"),
        (F.col("taken_turns") + F.col("own_turns") == 0).alias("ends"), *_unchanged())
    head = branches.withColumn("turn", F.explode("taken")).select(
        "conv_id", F.col("turn.position").alias("depth"), "turn.value_low", "turn.value_high", "turn.turn_low",
        "turn.turn_high", "turn.chars", (F.col("turn.total") - F.col("turn.chars")).alias("before"),
        ((F.col("turn.position") == F.col("taken_turns")) & (F.col("own_turns") == 0)).alias("ends"), *_unchanged())
    blocks = branches.where("own_turns > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("shared") / _BLOCK), F.floor(F.col("length") / _BLOCK))))
    after = F.col("position") - F.col("shared")
    tail = (turns.withColumn("block", F.floor(F.col("position") / _BLOCK)).drop("part")
            .withColumnRenamed("chars", "turn_chars").join(blocks, ["conv_id", "block"]).where(after > 0)
            .select("conv_id", (F.col("taken_turns") + after).alias("depth"), "value_low", "value_high", "turn_low",
                    "turn_high", F.col("turn_chars").alias("chars"),
                    (F.col("branch_total") + F.col("total") - F.col("turn_chars") - F.col("own_total")).alias("before"),
                    (F.col("position") == F.col("length")).alias("ends"),
                    F.col("branch_value_low").alias("branch_low"), F.col("branch_value_high").alias("branch_high"),
                    F.col("own_value_low").alias("own_low"), F.col("own_value_high").alias("own_high"), after.alias("after")))
    return root.unionByName(head).unionByName(tail).mapInArrow(
        _places, "conv_id long, depth long, turn_low long, turn_high long, chars long, before long, ends boolean, "
                 "node_low long, node_high long, parent_low long, parent_high long")


def _unchanged() -> list[Column]:
    return [F.lit(0).cast("long").alias(c) for c in ("branch_low", "branch_high", "own_low", "own_high", "after")]


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids that end in one node, as text."""
    def row(node, ids):
        return pa.RecordBatch.from_pydict({name: [v] for name, v in zip(_NODE, node)} | {
            "first": [ids[0]], "ids": [",".join(map(str, ids))]})

    node, ids = None, []
    for batch in batches:
        for *place, conv in zip(*(batch[name].to_pylist() for name in (*_NODE, "conv_id"))):
            if ids and (place != node or len(ids) == _CHUNK):
                yield row(node, ids)
                ids = []
            node = place
            ids.append(conv)
    if ids:
        yield row(node, ids)


def _ids_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(node, digest):
        return pa.RecordBatch.from_pydict({name: [v] for name, v in zip(_NODE, node)} | {"ends_sha256": [digest.hexdigest()]})

    node, digest = None, None
    for batch in batches:
        for *place, ids in zip(*(batch[name].to_pylist() for name in (*_NODE, "ids"))):
            if place == node:
                digest.update(b",")
            else:
                if digest:
                    yield row(node, digest)
                node, digest = place, sha256()
            digest.update(ids.encode())
    if digest:
        yield row(node, digest)


def _ends(members: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end in each node.

    The ids are sorted over all tasks and joined to long texts there; only those
    texts pass through the one task that has to read a node's ids in order.
    """
    order = [*_NODE, "conv_id"]
    key = ", ".join(f"{name} long" for name in _NODE)
    texts = (members.where("ends").select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_joined_ids, f"{key}, first long, ids string"))
    return (texts.repartition(*_NODE).sortWithinPartitions(*_NODE, "first")
            .mapInArrow(_ids_digest, f"{key}, ends_sha256 string"))


def _top_parents(owners: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each conversation that owns nodes, who owns the parent of the first of them."""
    parents = nodes.where("n_children > 0").select(*_NODE, "n_children", F.col("conv_id").alias("parent_conv_id"))
    hot = parents.where(F.col("n_children") > nodes.count() / _MOST_HOT + 100).drop("n_children")
    tops = owners.where("first_depth > 0").select("conv_id", (F.col("first_depth") - 1).alias("depth"),
                                                  F.col("parent_low").alias("node_low"), F.col("parent_high").alias("node_high"))
    found = tops.join(F.broadcast(hot), _NODE, "left")
    rest = found.where("parent_conv_id is null").drop("parent_conv_id").join(parents.drop("n_children"), _NODE)
    return found.where("parent_conv_id is not null").unionByName(rest).select(
        "conv_id", (F.col("depth") + 1).alias("depth"), "parent_conv_id")


def prefix_trie(conversations: DataFrame, base: Column, shared: Column) -> DataFrame:
    """One row for each distinct beginning of the rebuilt conversations.

    ``conversations`` has a row per turn: conv_id, turn (the order; nulls come
    first, equal ones in an order that depends on their content), role and text
    (null is empty). ``base`` and ``shared`` are expressions of conv_id: a
    conversation is rebuilt from the first ``shared`` turns (MOST_SHARED at
    most) of the conversation ``base``, or as many as that has, and its own
    turns after its first ``shared``. Rows without a conv_id are left out.

    Returns conv_id (the smallest with this beginning), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (characters that need not be
    read again, summed over the subtree) and ends_sha256 (digest of the ids
    that end here). No conversations give no rows.
    """
    scratch = Scratch(conversations.sparkSession, "conversation-trie")
    turns = _ordered_turns(conversations, scratch)
    branches = scratch.save(_branches(turns, base, shared))
    members = scratch.save(_members(turns, branches))
    nodes = scratch.save(members.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("turn_low", "turn_high") for f in (F.min, F.max)],
        *[F.min(c).alias(c) for c in ("chars", "before", "parent_low", "parent_high")]))
    if not nodes.where("min_turn_low <> max_turn_low or min_turn_high <> max_turn_high").isEmpty():
        raise ValueError("different conversations have equal fingerprints")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_low").alias("node_low"),
        F.col("parent_high").alias("node_high")).agg(F.count("*").alias("n_children"))
    nodes = scratch.save(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]))
    owners = scratch.save(nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first_depth"), F.min("before").alias("shared_chars"),
        F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaf"),
        F.min(F.when(F.col("n_convs") == 1, F.col("depth"))).alias("alone"),
        F.min_by("parent_low", "depth").alias("parent_low"), F.min_by("parent_high", "depth").alias("parent_high")))
    # Beyond the depth where a conversation is alone, every node is a chain of its own.
    last = F.least(F.coalesce(F.col("alone") - 1, F.col("depths")), F.col("depths"))
    shares = (branches.select("conv_id", "all_chars", (F.col("taken_turns") + F.col("own_turns")).alias("depths"))
              .join(owners, "conv_id", "left").withColumn("last", last).where("last >= 0")
              .select("conv_id", "last", F.coalesce("shared_chars", "all_chars").alias("shared_chars"),
                      F.coalesce("leaf", F.lit(0)).alias("leaf"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("last") / _BLOCK))).alias("block")))
    sums = (members.select("conv_id", *_NODE, "before", F.floor(F.col("depth") / _BLOCK).alias("block"))
            .join(shares, ["conv_id", "block"]).where("depth <= last").groupBy(*_NODE)
            .agg(F.sum("leaf").alias("n_leaves"),
                 F.sum(F.greatest(F.col("shared_chars") - F.col("before"), F.lit(0))).alias("saved_tokens")))
    parent = F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return (nodes.join(sums, _NODE, "left").join(_ends(members), _NODE, "left")
            .join(_top_parents(owners, nodes), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
