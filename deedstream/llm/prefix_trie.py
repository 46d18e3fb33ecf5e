"""A prefix trie of conversations: which turns they share from the start, and what that saves.

A turn is known by a key of 20 bytes (a digest of role and text, and the text's size), so a
conversation is a short byte string. Equal conversations are merged first. The others are
dealt to shards by ranges of that string, so a shard holds whole subtrees, and a prefix that
very many conversations share is spread over several shards. Each shard packs its prefixes
into a double array: the child of node s by turn id c is slot ``base[s] + c``, and
``check[slot]`` names its parent. Turn ids are dense within the shard. Going down all
conversations at once, level by level, gives every node's members; going back up gives its
subtree's sums.

Only nodes on a shard's first and last conversation can also lie in other shards. Their
parts are merged afterwards, and their children learn the merged node's name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedstream.llm.storage import materialize

KEY_BYTES = 20
NODE_SCHEMA = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
# ``shared`` and ``parent`` name nodes that other shards may hold, too; ``size`` is that of the last text.
PART_SCHEMA = f"{NODE_SCHEMA}, shared string, parent string, size bigint"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, base, turns``: each conversation's turn keys in order, as hexadecimal text.

    Null roles and texts are empty, null turns come first, and turns that repeat a number
    stand in the order of role, then of a digest. Rows without a conversation are left out.
    ``base`` is the conversation whose start this one takes over.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text))
    key = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")).alias("key")
    conv = turns["conv_id"].cast("bigint")
    rows = turns.where(conv.isNotNull()).select(conv.alias("conv_id"), (conv - conv % 5).alias("base"), F.struct(turns["turn"].alias("turn"), role.alias("role"), key).alias("turn"))
    # Dealt by base, conversations are grouped and meet their base without another shuffle.
    return rows.repartition("base").groupBy("base", "conv_id").agg(F.sort_array(F.collect_list("turn")).getField("key").alias("turns"))


def rebuild_conversations(paths: DataFrame) -> DataFrame:
    """``conv_id, path``: each conversation with its first h turns taken from its base.

    h is the checksum of conv_id modulo 9; a base with fewer turns gives all, a missing one
    none. ``path`` is the binary string of turn keys.
    """
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9).cast("int")
    first = F.max(F.when(F.col("conv_id") == F.col("base"), F.slice("turns", 1, 8))).over(Window.partitionBy("base"))
    taken = F.coalesce(F.slice(first, F.lit(1), h), F.array().cast("array<string>"))
    own = F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1)))
    return paths.select("conv_id", F.unhex(F.array_join(F.concat(taken, own), "")).alias("path"))


def distinct_sequences(rebuilt: DataFrame) -> DataFrame:
    """``path, conv_id, n, ends``: each sequence of turns once.

    ``conv_id`` is its smallest conversation, ``n`` their number and ``ends`` the digest of
    their ids in order. The ids of a sequence pass one task in order, since a digest needs
    that, but only ids do, and none is kept.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, path, first, n, ends = ["conv_id", "n", "ends"], None, None, 0, None
        for batch in batches:
            done = []
            for digest, conv in zip(batch["digest"], batch["conv_id"]):
                if digest != path:
                    if n:
                        done.append((first, n, ends.hexdigest()))
                    path, first, n, ends = digest, conv, 0, hashlib.sha256()
                ends.update(f",{conv}".encode() if n else str(conv).encode())
                n += 1
            yield pd.DataFrame(done, columns=names)
        if n:
            yield pd.DataFrame([(first, n, ends.hexdigest())], columns=names)

    ids = rebuilt.select(F.unhex(F.md5("path")).alias("digest"), "conv_id").repartition("digest").sortWithinPartitions("digest", "conv_id")
    return rebuilt.join(ids.mapInPandas(digest, "conv_id bigint, n bigint, ends string"), "conv_id").select("path", "conv_id", "n", "ends")


class DoubleArray:
    """A trie packed into two arrays; slot 0 is the root and free slots have ``check`` -1."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        # All before the first is full, all beyond the last is free, and about the middle one there was room lately.
        self._from, self._roomy, self._end = 1, 1, 1

    def _reach(self, slot: int) -> None:
        while slot >= len(self.check):
            self.base = np.concatenate([self.base, np.zeros_like(self.base)])
            self.check = np.concatenate([self.check, np.full_like(self.check, -1)])

    def _free(self, count: int) -> np.ndarray:
        """The next free slots; those before them count as full from now on."""
        self._reach(self._from + count)
        while len(free := np.flatnonzero(self.check[self._from :] == -1)) < count:
            self._reach(2 * len(self.check) - 1)
        return free[:count] + self._from

    def add_only_children(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """One child for each parent: any free slot will do."""
        if len(parents):
            slots = self._free(len(parents))
            self.base[parents], self.check[slots] = slots - codes, parents
            self._from = int(slots[-1]) + 1
            self._end = max(self._end, self._from)

    def add_children(self, parent: int, codes: np.ndarray) -> None:
        """Several children of a parent, in ascending order, at the first place where all fit."""
        self._reach(max(self._from, self._roomy) + 64)
        starts = [np.flatnonzero(self.check[a : a + 64] == -1) + a for a in (self._from, self._roomy)]
        for start in [*np.concatenate(starts).tolist(), self._end]:
            slots = codes + (start - codes[0])
            self._reach(int(slots[-1]))
            if (self.check[slots] == -1).all():
                self.base[parent], self.check[slots] = start - codes[0], parent
                self._roomy, self._end = int(start), max(self._end, int(slots[-1]) + 1)
                return

    def children(self, slots: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Where turn ids lead from each node."""
        found = self.base[slots] + codes
        assert (self.check[found] == slots).all()
        return found


def trie_nodes(paths: list[bytes], convs: np.ndarray, counts: np.ndarray, ends: list[str]) -> pd.DataFrame:
    """Nodes of one shard's sorted, distinct sequences, as ``PART_SCHEMA``."""
    lengths = np.array([len(p) // KEY_BYTES for p in paths])
    keys, codes = np.unique(np.frombuffer(b"".join(paths), f"S{KEY_BYTES}") if lengths.any() else np.zeros(0, f"S{KEY_BYTES}"), return_inverse=True)
    begins, trie = np.cumsum(lengths) - lengths, DoubleArray()
    at, on, levels, turn_of = np.zeros(len(paths), np.int64), np.arange(len(paths)), [np.zeros(1, np.int64)], {}
    walks = [(on, at.copy())]
    for depth in range(int(lengths.max())):
        on = on[lengths[on] > depth]
        code = codes[begins[on] + depth]
        edges = np.unique(np.stack([at[on], code]), axis=1)
        parents, first, size = np.unique(edges[0], return_index=True, return_counts=True)
        for parent, i, n in zip(parents[size > 1], first[size > 1], size[size > 1]):
            trie.add_children(int(parent), edges[1, i : i + n])
        trie.add_only_children(parents[size == 1], edges[1, first[size == 1]])
        at[on] = trie.children(at[on], code)
        levels.append(trie.children(*edges))
        turn_of[depth + 1] = edges[1]
        walks.append((on, at[on]))
    n_slots = len(trie.check)
    members, smallest = np.zeros(n_slots, np.int64), np.full(n_slots, np.iinfo(np.int64).max)
    for on, slots in walks:
        np.add.at(members, slots, counts[on])
        np.minimum.at(smallest, slots, convs[on])
    sizes, shared, names = np.zeros(n_slots, np.int64), np.zeros(n_slots, bool), {}
    text_size = keys.view("u1").reshape(-1, KEY_BYTES)[:, 16:].copy().view(">u4")[:, 0].astype(np.int64)
    for depth, code in turn_of.items():
        sizes[levels[depth]] = text_size[code]
    for path in {0, len(paths) - 1}:
        slot, name = 0, hashlib.md5()
        shared[0], names[0] = True, name.hexdigest()
        for depth in range(lengths[path]):
            slot = int(trie.base[slot] + codes[begins[path] + depth])
            name.update(paths[path][depth * KEY_BYTES : (depth + 1) * KEY_BYTES])
            shared[slot], names[slot] = True, name.hexdigest()
    children, leaves, saved = (np.zeros(n_slots, np.int64) for _ in range(3))
    for slots in reversed(levels):  # shared nodes are added up when their parts are merged
        own = slots[~shared[slots]]
        leaves[own] += children[own] == 0
        saved[own] += (members[own] - 1) * sizes[own]
        for total, part in ((children, np.ones_like(own)), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, trie.check[own], part)
    ended = dict(zip(at.tolist(), ends))
    slots, depth = np.concatenate(levels), np.repeat(np.arange(len(levels)), [len(s) for s in levels])
    up = trie.check[slots]
    return pd.DataFrame({
        "conv_id": smallest[slots], "depth": depth, "parent_conv_id": smallest[up], "n_convs": members[slots], "n_children": children[slots],
        "n_leaves": leaves[slots], "saved_tokens": saved[slots], "ends_sha256": [ended.get(s, NO_ENDS) for s in slots.tolist()],
        "shared": [names.get(s) for s in slots.tolist()], "parent": [names.get(u) if d else None for u, d in zip(up.tolist(), depth.tolist())],
        "size": sizes[slots],
    })


def merge_shared(parts: pd.DataFrame) -> pd.DataFrame:
    """Whole nodes from the parts that the shards hold of them."""
    sums = {c: "sum" for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    one = {"conv_id": "min", "depth": "first", "parent": "first", "size": "first", "ends_sha256": lambda e: next((x for x in e if x != NO_ENDS), NO_ENDS)}
    nodes = parts.groupby("shared").agg(sums | one).sort_values("depth", ascending=False).to_dict("index")
    for node in nodes.values():  # the deepest first
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            up = nodes[node["parent"]]
            node["parent_conv_id"] = up["conv_id"]
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
    merged = pd.DataFrame.from_dict(nodes, "index").rename_axis("shared").reset_index()
    merged["parent_conv_id"] = pd.array([n.get("parent_conv_id") for n in nodes.values()], "Int64")  # the root has none
    return merged[[c.split()[0] for c in PART_SCHEMA.split(", ")]]


def prefix_trie(turns: DataFrame) -> DataFrame:
    """``NODE_SCHEMA``: every distinct start of the rebuilt conversations, the empty one included.

    ``saved_tokens`` are the UTF-8 bytes that a cache of shared starts saves in the subtree.
    No conversations give no rows.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if held := [b for b in batches if len(b)]:
            shard = pd.concat(held)
            yield trie_nodes(shard["path"].tolist(), shard["conv_id"].to_numpy(), shard["n"].to_numpy(), shard["ends"].tolist())

    rebuilt = materialize(rebuild_conversations(conversation_paths(turns)), "rebuilt")
    shards = distinct_sequences(rebuilt).repartitionByRange("path").sortWithinPartitions("path")
    parts = materialize(shards.mapInPandas(build, PART_SCHEMA), "trie")
    # Two conversations for each shard: bounded by the number of shards, not of conversations.
    shared = parts.where("shared is not null").groupBy().applyInPandas(merge_shared, PART_SCHEMA)
    shared = materialize(shared, "shared")
    names = shared.select(F.col("shared").alias("parent"), F.col("conv_id").alias("known"))
    own = parts.where("shared is null").join(names, "parent", "left").withColumn("parent_conv_id", F.coalesce("known", "parent_conv_id"))
    columns = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
    return own.select(columns).unionByName(shared.select(columns))
