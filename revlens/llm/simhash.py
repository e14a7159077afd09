"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Distinct fingerprints are dealt to shards by a tree of vantage points: at each
node, fingerprints nearer to the vantage point than a threshold go one way,
the others the other way. By the triangle inequality, two fingerprints within
``distance`` bits can only be in different branches if both lie close to the
threshold; those are also sent across, so every close pair meets in a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import map_slices, saved, texts
from revlens.llm.components import connected_components

SHINGLE = 3
DISTANCE = 2
SEED = 42
# Distinct fingerprints aimed at per shard, and the sample that places the vantage points.
SHARD_ROWS = 16_000
SAMPLE_ROWS = 4_000


def fingerprint(text: str, width: int = SHINGLE) -> int:
    """64 bits, each the majority of that bit in the hashes of the text's word shingles; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - width + 1].tolist(),
                                                                  ends[width - 1:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        part = hashes[lo: lo + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """(``doc_id``, ``bits``): the fingerprint of every whole text as a signed 64-bit integer."""

    def compute(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t, width) for t in batch["text"].to_pylist()], dtype=np.uint64)
        return {"bits": found.view(np.int64)}

    rows = texts(docs)
    return map_slices(rows, compute, "bits long")


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count(np.bitwise_xor(a, b))


def vantage_tree(sample: np.ndarray, depth: int, seed: int = 1) -> list[tuple[int, int]]:
    """Vantage point and threshold of each inner node of a full binary tree, in heap order.

    Thresholds halve the sample. Of a few candidates, the vantage point with
    the fewest sampled fingerprints near its threshold is taken.
    """
    rng = np.random.default_rng(seed)
    nodes: list[tuple[int, int]] = []
    level = [sample]
    for _ in range(depth):
        below = []
        for rows in level:
            pool = rows if len(rows) else sample
            best = None
            for point in rng.choice(pool, min(8, len(pool)), replace=False):
                far = differing(pool, point)
                threshold = int(np.median(far))
                cost = np.mean(np.abs(far - threshold) <= DISTANCE) + abs(np.mean(far <= threshold) - 0.5)
                if best is None or cost < best[0]:
                    best = cost, int(point), threshold
            nodes.append(best[1:])
            inside = differing(rows, np.uint64(best[1])) <= best[2]
            below += [rows[inside], rows[~inside]]
        level = below
    return nodes


def shards_of(bits: np.ndarray, tree: list[tuple[int, int]], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shard) pairs: each fingerprint's own shard, and the later ones that its surroundings reach into."""
    rows, node, own = np.arange(len(bits)), np.zeros(len(bits), np.int64), np.ones(len(bits), bool)
    for first in (2**k - 1 for k in range(len(tree).bit_length())):
        points = np.array([p for p, _ in tree[first: 2 * first + 1]], dtype=np.uint64)
        thresholds = np.array([t for _, t in tree[first: 2 * first + 1]], dtype=np.int64)
        far = differing(bits[rows], points[node - first]).astype(np.int64) - thresholds[node - first]
        left, right = far <= distance, far > -distance
        inside = far <= 0
        rows = np.concatenate([rows[left], rows[right]])
        own = np.concatenate([(own & inside)[left], (own & ~inside)[right]])
        node = np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
    home = np.zeros(len(bits), np.int64)
    home[rows[own]] = node[own]
    later = node >= home[rows]
    return rows[later], node[later]


def linked_groups(bits: np.ndarray, distance: int, block: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Links (i, j) that join all fingerprints within ``distance`` bits of each other, at most one per fingerprint.

    Fingerprints are sorted by their distance to one of them; by the triangle
    inequality only neighbours in that order are compared. Found ones leave
    the search, so a dense group gives a tree of links, not all its pairs.
    """
    far = differing(bits, bits[0])
    order = np.argsort(far, kind="stable")
    bits, far = bits[order], far[order].astype(np.int64)
    first = np.searchsorted(far, np.arange(65 + distance) - distance)
    last = np.searchsorted(far, np.arange(65) + distance, side="right")
    waiting = np.ones(len(bits), dtype=bool)
    a, b = [], []
    for lo in range(0, len(bits), block):
        own = np.arange(lo, min(lo + block, len(bits)))
        span = slice(lo, last[far[own[-1]]])  # earlier ones have had their turn
        near = (differing(bits[own, None], bits[None, span]) <= distance) & waiting[None, span]
        near[np.arange(len(own)), own - lo] = False
        for i in own[near.any(axis=1)]:
            if not waiting[i]:
                continue
            waiting[i] = False
            frontier = [i]
            while frontier:
                k = frontier.pop()
                around = slice(first[far[k]], last[far[k]])
                found = np.flatnonzero(waiting[around] & (differing(bits[around], bits[k]) <= distance)) + around.start
                waiting[found] = False
                a += [k] * len(found)
                b += found.tolist()
                frontier += found.tolist()
    return order[np.array(a, dtype=np.int64)], order[np.array(b, dtype=np.int64)]


def close_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) between the ids of distinct fingerprints (``bits``, ``id``) within ``distance`` bits.

    Linked fingerprints are joined by a chain of links, not by all pairs.
    """
    n = distinct.count()
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / SHARD_ROWS))))
    sample = distinct.orderBy(F.xxhash64("bits")).limit(SAMPLE_ROWS).toPandas() if depth else None
    tree = vantage_tree(sample["bits"].to_numpy().view(np.uint64), depth) if depth else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shard = shards_of(batch["bits"].to_numpy().view(np.uint64), tree, distance)
            kept = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(shard), kept["bits"], kept["id"]], ["shard", "bits", "id"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        a, b = linked_groups(group["bits"].to_numpy().view(np.uint64), distance)
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    kind = dict(distinct.dtypes)["id"]
    dealt = distinct.select("bits", "id").mapInArrow(deal, f"shard long, bits long, id {kind}")
    return dealt.groupBy("shard").applyInPandas(link, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, width: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per document its ``fingerprint`` (hexadecimal) and ``component_id``, the smallest id linked to it.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits. Missing and empty texts have fingerprint zero and are linked like any
    other. A row without an id gets its fingerprint, links nothing and has no
    component. Repeated rows stay.
    """
    found = saved(fingerprints(docs, width))
    distinct = saved(found.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("id")))
    groups = connected_components(close_links(distinct, distance))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return found.join(named, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
