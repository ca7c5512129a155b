"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents whose 64-bit fingerprints differ in at most ``radius`` bits are
linked; a group is everything reachable over links.

The distinct fingerprints are dealt to shards such that two fingerprints
within the radius always share a shard: the 64 bits are cut into
``radius + 2`` blocks, and since differing bits touch at most ``radius`` of
them, two whole blocks agree. Every shard builds one BK-tree, whose children
hang at their Hamming distance from the parent, and a search follows only the
edges within the radius. A shard that holds too many fingerprints is split by
further blocks in the same way until its size is bounded, so no link is lost.
Trees live in the task that holds the shard; nothing that grows with the
corpus is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, groupby, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.components import connected_components
from lotline.llm.texts import documents, map_rows, table
from lotline.sources.tables import materialize

SHINGLE_WORDS = 3
RADIUS = 2
MAX_SHARD = 20_000
HASH_SEED = 42


def fingerprint(data: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    Letters A-Z count as lower case. A text with fewer words than a shingle
    is one shingle. A bit is set if more than half of the shingle hashes set it.
    """
    words = (data or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def signed(value: int) -> int:
    """The 64-bit pattern ``value`` as Spark's long."""
    return value - (1 << 64) if value >> 63 else value


class BKTree:
    """Fingerprints by Hamming distance: a child hangs at its distance from its parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Payloads of all stored values within ``radius`` bits of ``value``."""
        todo = [self.root] if self.root else []
        while todo:
            stored, payload, children = todo.pop()
            distance = (stored ^ value).bit_count()
            if distance <= radius:
                yield payload
            if len(children) <= 2 * radius + 1:
                todo += [child for at, child in children.items() if abs(at - distance) <= radius]
            else:
                todo += [children[at] for at in range(distance - radius, distance + radius + 1) if at in children]

    def add(self, value: int, payload: int) -> None:
        node = (value, payload, {})
        if self.root is None:
            self.root = node
            return
        parent = self.root
        while (child := parent[2].get(distance := (parent[0] ^ value).bit_count())) is not None:
            parent = child
        parent[2][distance] = node


def _link_shards(rows: Iterator[tuple], radius: int) -> Iterator[tuple]:
    """Rows (mask, value, fingerprint, node), sorted by shard: a spanning set of each shard's links."""
    for _, shard in groupby(rows, key=lambda row: row[:2]):
        tree, parent = BKTree(), {}

        def top(node: int, parent: dict = parent) -> int:
            while parent[node] != node:
                parent[node] = node = parent[parent[node]]
            return node

        for _, _, value, node in shard:
            value &= (1 << 64) - 1
            parent[node] = node
            for other in tree.near(value, radius):
                a, b = top(node), top(other)
                parent[max(a, b)] = min(a, b)
            tree.add(value, node)
        yield from ((node, top(node)) for node in parent if top(node) != node)


def _split_bits(free: int, parts: int) -> list[int]:
    """``parts`` masks that share out the bits set in ``free`` in runs of nearly equal length."""
    bits = [1 << k for k in range(64) if free >> k & 1]
    cuts = [len(bits) * k // parts for k in range(parts + 1)]
    return [sum(bits[a:b]) for a, b in zip(cuts, cuts[1:])]


def _sharded(nodes: DataFrame, radius: int, max_shard: int) -> DataFrame:
    """Rows (mask, value, fingerprint, node): each fingerprint in every shard where it may have a neighbour."""
    everything = (1 << 64) - 1
    masks = [a | b for a, b in combinations(_split_bits(everything, radius + 2), 2)]
    rows = nodes.select("fingerprint", "node", F.explode(F.array(*map(F.lit, map(signed, masks)))).alias("mask"))
    done = None
    while True:
        rows = rows.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        rows = materialize(rows.join(sizes, ["mask", "value"]), "shards")
        # Of fingerprints that agree in all but n bits there are at most 2**n.
        bounded = [signed(m) for m in masks if (1 << (~m & everything).bit_count()) <= max_shard]
        small = (F.col("size") <= max_shard) | F.col("mask").isin(bounded)
        ready = rows.filter(small).select("mask", "value", "fingerprint", "node")
        done = ready if done is None else done.union(ready)
        rows = rows.filter(~small)
        if rows.isEmpty():
            return done
        finer = {m: [m | s for s in _split_bits(~m & everything, radius + 1)] for m in masks}
        pairs = [F.struct(F.lit(signed(m)).alias("m"), F.lit(signed(n)).alias("n")) for m, ns in finer.items() for n in ns]
        choices = F.transform(F.filter(F.array(*pairs), lambda p: p.m == F.col("mask")), lambda p: p.n)
        rows = rows.select("fingerprint", "node", F.explode(choices).alias("mask"))
        masks = sorted({n for ns in finer.values() for n in ns})


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    max_shard: int = MAX_SHARD) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``radius`` bits. Texts that are null,
    empty or blank have fingerprint zero and are linked like any other.
    Repeated rows are returned as often as they come in; rows without a doc_id
    join a group but never name one.
    """
    prints = map_rows(documents(docs), partial(_fingerprint_rows, shingle_words=shingle_words),
                      "doc_id long, fingerprint long")
    prints = materialize(prints, "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    shards = (_sharded(nodes.filter("node IS NOT NULL"), radius, max_shard).repartition("mask", "value")
              .sortWithinPartitions("mask", "value", "node"))
    groups = connected_components(map_rows(shards, partial(_link_shards, radius=radius), "a long, b long"))
    member = (nodes.join(groups, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(member, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def _fingerprint_rows(rows: Iterator[tuple], shingle_words: int) -> Iterator[tuple]:
    return ((doc_id, signed(fingerprint(data, shingle_words))) for doc_id, data in rows)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by three-word shingles and at most two differing bits."""
    return near_duplicates(table(spark, data_dir, "documents"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with only the document of smallest id of each near-duplicate group; rows without a doc_id stay."""
    found = near_duplicates(docs, shingle_words, radius)
    copies = materialize(found.filter("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct(), "copies")
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
