"""SimHash fingerprints of texts, and groups of texts whose fingerprints nearly agree.

Fingerprints are searched through vantage-point trees. All 64 bits lie too evenly
around any vantage point for its distances to prune much, so the bits are cut into
parts and each part has a tree of its own. Two fingerprints that differ in at most d
bits differ in at most d // parts bits in one of the parts at least, and that small
radius prunes well. Each level of a tree has one vantage point and a cut: by the
triangle inequality two close fingerprints can't lie on different sides of the cut
unless one of them is within the radius of it, and such boundary rows go to both
sides. So every close pair meets in some leaf, where all bits are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import broadcast_if_small, ready_workers, staged

#: Parts that the 64 bits are cut into, each with its own tree.
PARTS = 3
#: Trees get deeper until a leaf holds about this many fingerprints.
LEAF_ROWS = 2048
#: A leaf that the vantage points can't split is compared in slices of this many rows.
SLICE_ROWS = 8192
#: What one level leaves of a leaf, boundary rows included.
SHRINK = 0.6
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash over runs of ``shingle`` words; bit set if set in over half the runs' hashes.

    A text with fewer words is one run; null or no words gives 0.
    """
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    runs = len(words) - shingle + 1
    ones = np.zeros(64, np.int64)
    for first in range(0, runs, HASHES_AT_ONCE):
        some = words[first : first + HASHES_AT_ONCE + shingle - 1]
        joined = map(b" ".join, zip(*(some[i:] for i in range(shingle)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in joined), np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > runs, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int, id_col: str, text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document; the 64 bits are held in a signed long."""
    ready_workers(documents.sparkSession)
    kind = documents.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"id": batch["id"], "fingerprint": np.array([fingerprint(x, shingle) for x in batch["text"]], np.int64)}
            )

    columns = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return columns.mapInPandas(hashed, f"id {kind}, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _masks() -> list[int]:
    edges = [64 * i // PARTS for i in range(PARTS + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]


def _distance(point: int, mask: int) -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(point))).bitwiseAND(F.lit(_signed(mask))))


def tree_leaves(distinct: DataFrame, radius: int) -> DataFrame:
    """Put each fingerprint into the leaves of every part's tree, as (part, leaf, fingerprint).

    All nodes of a level share one vantage point; its cut is the median distance of all
    fingerprints. Depth follows from their number, so leaves stay small as tables grow.
    """
    depth = max(0, math.ceil(math.log(max(1, distinct.count()) / LEAF_ROWS) / -math.log(SHRINK)))
    points = np.random.default_rng(64).integers(0, 1 << 64, size=(PARTS, depth), dtype=np.uint64)
    masks = _masks()
    middle = [F.percentile_approx(_distance(int(p), masks[k]), 0.5) for k in range(PARTS) for p in points[k]]
    found = distinct.agg(*middle).first() if middle else []
    cuts = np.array([x or 0 for x in found], np.int64).reshape(PARTS, depth) - radius

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for part in range(PARTS):
                rows, leaf = np.arange(len(prints)), np.zeros(len(prints), np.int64)
                for point, cut in zip(points[part], cuts[part], strict=True):
                    far = np.bitwise_count((prints[rows] ^ point) & np.uint64(masks[part])).astype(np.int64)
                    near, beyond = far <= cut + radius, far > cut
                    rows, leaf = (
                        np.concatenate([rows[near], rows[beyond]]),
                        np.concatenate([leaf[near] * 2, leaf[beyond] * 2 + 1]),
                    )
                yield pd.DataFrame({"part": np.int32(part), "leaf": leaf, "fingerprint": prints[rows].view(np.int64)})

    return distinct.select("fingerprint").mapInPandas(placed, "part int, leaf long, fingerprint long")


def sliced(leaves: DataFrame) -> DataFrame:
    """Split leaves above ``SLICE_ROWS`` so that every two slices of a leaf meet in a group of their own."""
    large = leaves.groupBy("part", "leaf").count().where(F.col("count") > SLICE_ROWS)
    large = staged(large.select("part", "leaf", F.ceil(F.col("count") / SLICE_ROWS).alias("slices")), "large-leaves")
    joined = leaves.join(broadcast_if_small(large), ["part", "leaf"], "left")
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), slices)
    return joined.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))).select(
        "part", "leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"
    )


def close_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all groups of close fingerprints: each row but a group's first, and that first.

    There are fewer links than rows, however many pairs are close.
    """
    prints = np.unique(prints)
    paired = np.zeros(len(prints), bool)
    for first in range(0, len(prints), 256):
        apart = np.bitwise_count(prints[first : first + 256, None] ^ prints[None, :])
        paired[first : first + 256] = (apart <= max_bits).sum(axis=1) > 1
    left, ends, roots = prints[paired], [], []
    while len(left):
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for first in range(0, len(front), 256):
                near |= (np.bitwise_count(front[first : first + 256, None] ^ left[None, :]) <= max_bits).any(axis=0)
            front, left = left[near], left[~near]
            ends.append(front)
            roots.append(np.full(len(front), root))
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *ends]), np.concatenate([none, *roots])


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node, root being the smallest node that it reaches.

    ``links`` has the columns a and b. Each round hangs the neighbours of a node, first
    the larger and then the smaller ones, on the smallest of them, until nothing moves.
    Only smallest neighbours are aggregated, so a node with very many links is never
    gathered in one place.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(
    documents: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Returns one row per document: ``id_col``, fingerprint (16 hex digits) and component_id,
    the smallest id that can be reached over links. Equal fingerprints are searched
    once, however many documents share them. Texts that are null or have no words have
    fingerprint 0 and are linked like others. Null ids are kept as rows but are never a
    component's id unless it has no other. Other columns aren't read.
    """
    prints = staged(fingerprints(documents, shingle, id_col, text_col), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("lowest")), "distinct-fingerprints")
    leaves = staged(tree_leaves(distinct, max_bits // PARTS), "fingerprint-leaves")

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        ends, roots = close_links(group["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        return pd.DataFrame({"a": ends.view(np.int64), "b": roots.view(np.int64)})

    links = sliced(leaves).groupBy("part", "leaf", "low", "high").applyInPandas(compared, "a long, b long")
    rooted = distinct.join(connected(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    components = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
