"""Removal of byte strings that occur more than once in a corpus, exact at every byte.

Sorting the suffixes of a whole corpus is only needed where it repeats itself.
Every string of ``LENGTH`` bytes is represented by its anchor, the ``ANCHOR``
bytes in it with the smallest hash; equal strings have equal anchors at the
same place. So only strings whose anchor occurs twice can repeat. Around those
anchors, the text after and the (reversed) text before are sorted as suffixes
by deep-shallow sorting, and common prefixes of neighbours tell which strings
of ``LENGTH`` bytes are equal.

Documents are dealt to parts of bounded size; what parts exchange are anchors
and, once per part however often it stands there, the text around them. The
text around one anchor is sorted in one task. An anchor that stands in very
many places has too much of it, so there each string of ``LENGTH`` bytes is
matched on its own, by a 128-bit digest that also says which task matches it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import texts
from revlens.llm.string_sort import sorted_order

LENGTH = 200
ANCHOR = 32
PART_BYTES = 8 << 20
CHUNK_BYTES = 1 << 20
COMMON = 2_000  # places of an anchor beyond which its strings are matched singly

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
_LOW = np.uint64(0xFFFFFFFF)


def anchor_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes within texts that end at ``ends``.

    Returns the anchor's hash and place, and the first and last start of the
    consecutive strings that it represents. Of equal hashes the first counts.
    """
    starts = np.concatenate([[0], ends[:-1]])
    if not (ends - starts >= length).any():
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    n = len(data) - ANCHOR + 1
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(ANCHOR // 8):
        hashes ^= words[8 * k: 8 * k + n]
        hashes *= _MIX[k % 4]
        hashes ^= hashes >> np.uint64(32)
    least = (hashes & ~_LOW) | np.arange(n, dtype=np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - width + reach], least[width - reach:])
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    long = ends - starts >= length
    inside[starts[long]] += 1
    inside[ends[long] - length + 1] -= 1
    at = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    place = (least[at] & _LOW).astype(np.int64)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return hashes[place[first]], place[first], at[first], at[last]


def _chunks(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Texts of a part, unpacked a bounded number of bytes at a time: bytes end to end, ends, and row numbers."""
    sizes, packed = table["n_bytes"].to_pylist(), table["packed"]
    rows: list[int] = []
    total = 0
    for i, size in enumerate(sizes):
        rows.append(i)
        total += size
        if total >= CHUNK_BYTES or i == len(sizes) - 1:
            data = b"".join(pa.decompress(packed[k].as_py(), sizes[k], "zstd", asbytes=True) for k in rows if sizes[k])
            yield np.frombuffer(data, dtype=np.uint8), np.cumsum([sizes[k] for k in rows]), rows
            rows, total = [], 0


def _context_key(data: np.ndarray, place: int, first: int, last: int, length: int) -> tuple[int, bytes]:
    around = data[first: last + length].tobytes()
    return xxhash.xxh64_intdigest(around, place - first), around


def _totals(codes: list[np.ndarray], times: list[np.ndarray]) -> list[np.ndarray]:
    """How often each code stands in all arrays together."""
    _, same = np.unique(np.concatenate(codes), return_inverse=True)
    return np.split(np.bincount(same, np.concatenate(times))[same], np.cumsum([len(c) for c in codes])[:-1])


def _dealt(codes: np.ndarray, times: np.ndarray, buckets: np.ndarray, part: int) -> dict[str, pa.Array]:
    """Codes of a part and how often they stand there, packed into one row for each bucket."""
    order = np.argsort(buckets, kind="stable")
    groups = [g for g in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1) if len(g)]
    times = np.minimum(times, np.iinfo(np.uint16).max).astype(np.uint16)
    return {"bucket": pa.array([buckets[g[0]] for g in groups], pa.int64()), "part": pa.array([part] * len(groups), pa.int64()),
            "codes": pa.array([codes[g].tobytes() for g in groups], pa.binary()),
            "code_times": pa.array([times[g].tobytes() for g in groups], pa.binary())}


def _filled(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """The table with all columns of the schema; those it lacks are null."""
    return pa.table([table[f.name].cast(f.type) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in schema],
                    schema=schema)


def _unpacked(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=kind) for x in column.to_pylist()]


def _digests(around: bytes, length: int) -> bytes:
    """Digests of all strings of ``length`` bytes in the text around an anchor, end to end."""
    return b"".join(xxhash.xxh3_128_digest(around[i: i + length]) for i in range(len(around) - length + 1))


def _among(digests: bytes, known: np.ndarray) -> np.ndarray:
    """Which digests are among the known ones, which are sorted."""
    own = np.frombuffer(digests, dtype="V16")
    return known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own if len(known) else np.zeros(len(own), dtype=bool)


def repeated_strings(before: list[bytes], after: list[bytes], times: np.ndarray, length: int) -> list[np.ndarray]:
    """Which strings around each anchor occur twice or more.

    ``before`` and ``after`` hold the text on both sides of an anchor's start,
    ``times`` how often it stands there. Entry j of a result is about the
    string that starts j bytes into ``before``.
    """

    def matrix(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        width = -(-width // 8) * 8
        rows = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), dtype=np.uint8).reshape(-1, width)
        return rows, np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))

    def ranked(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, size = matrix(strings, width)
        order, shared = sorted_order(rows, size)
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return size, rank, shared

    n = len(before)
    lead, lead_rank, lead_shared = ranked([s[::-1] for s in before], max(1, length - ANCHOR))
    tail, tail_rank, tail_shared = ranked(after, length)
    out = [np.zeros(int(a) - max(0, length - int(b)) + 1, dtype=bool) for a, b in zip(lead, tail)]
    for d in range(length - ANCHOR + 1):  # strings that start d bytes before their anchor
        own = np.flatnonzero((lead >= d) & (tail >= length - d))
        if len(own):
            left = np.cumsum(lead_shared < d)[lead_rank[own]]
            right = np.cumsum(tail_shared < length - d)[tail_rank[own]]
            _, same = np.unique(left * (n + 1) + right, return_inverse=True)
            for i in own[np.bincount(same, times[own])[same] > 1]:
                out[i][lead[i] - d] = True
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_bytes: bool = False) -> DataFrame:
    """Per document its bytes, those removed, the number of removed runs and a digest of the rest.

    A byte goes if a string of ``length`` bytes over it also starts anywhere
    else, in the same document or another. Strings never cross documents. A
    missing text counts as empty; repeated rows are repeats of each other.
    ``keep_bytes`` adds the remaining bytes as ``kept``.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    rows = texts(docs)
    parts = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)
    kind = dict(rows.dtypes)["doc_id"]
    common = COMMON

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pa.compress(t.encode(), "zstd", asbytes=True) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["part"], batch["doc_id"], pc.binary_length(batch["text"]).cast("int64"), pa.array(packed, pa.binary())],
                ["part", "doc_id", "n_bytes", "packed"])

    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))
    rows = rows.mapInArrow(pack, f"part long, doc_id {kind}, n_bytes long, packed binary")

    def list_anchors(table: pa.Table) -> pa.Table:
        found = np.concatenate([anchor_runs(data, ends, length)[0] for data, ends, _ in _chunks(table)])
        found, times = np.unique(found, return_counts=True)
        return pa.table(_dealt(found, times, (found % np.uint64(parts)).astype(np.int64), table["part"][0].as_py()))

    def match_anchors(table: pa.Table) -> pa.Table:
        own = _unpacked(table["codes"], "u8")
        totals = _totals(own, _unpacked(table["code_times"], "u2"))
        return pa.table({"part": table["part"],
                         "anchors": pa.array([a[(t > 1) & (t <= common)].tobytes() for a, t in zip(own, totals)], pa.binary()),
                         "common": pa.array([a[t > common].tobytes() for a, t in zip(own, totals)], pa.binary())})

    def cut_contexts(table: pa.Table, wanted: pa.Table) -> pa.Table:
        repeated, often = (np.frombuffer(b"".join(wanted[c].to_pylist()), dtype=np.uint64) for c in ("anchors", "common"))
        singly = set(often.tolist())
        either = np.concatenate([repeated, often])
        found: dict[int, list] = {}
        for data, ends, _ in _chunks(table) if len(either) else ():
            anchors, place, first, last = anchor_runs(data, ends, length)
            own = np.flatnonzero(np.isin(anchors, either))
            for anchor, p, a, b in zip(*(x[own].tolist() for x in (anchors, place, first, last))):
                key, around = _context_key(data, p, a, b, length)
                if key in found:
                    found[key][-1] = 2
                else:
                    found[key] = [anchor, around[: p - a], around[p - a:], 1]
        strings, string_times = [b""], [np.zeros(0, dtype=np.int64)]
        for key in [k for k, context in found.items() if context[0] in singly]:
            _, before, after, times = found.pop(key)
            strings.append(_digests(before + after, length))
            string_times.append(np.full(len(strings[-1]) // 16, times))
        columns = list(zip(*found.values())) or [[]] * 4
        part = table["part"][0].as_py() if len(table) else 0
        contexts = pa.table({"bucket": pa.array([anchor % parts for anchor in columns[0]], pa.int64()),
                             "part": pa.array([part] * len(found), pa.int64()),
                             "context": pa.array(np.array(list(found), dtype=np.uint64).view(np.int64)),
                             "before": pa.array(columns[1], pa.binary()), "after": pa.array(columns[2], pa.binary()),
                             "times": pa.array(columns[3], pa.int32())})
        digests, same = np.unique(np.frombuffer(b"".join(strings), dtype="V16"), return_inverse=True)
        buckets = (digests.view("u8")[::2] % np.uint64(parts)).astype(np.int64)
        single = _dealt(digests, np.bincount(same, np.concatenate(string_times)), buckets, part)
        # The part gets its common anchors back with the strings repeated there.
        back = {"bucket": [part], "part": [part], "common": [often.tobytes()]} if len(digests) else {}
        schema = pa.schema([*contexts.schema, ("codes", pa.binary()), ("code_times", pa.binary()), ("common", pa.binary())])
        return pa.concat_tables([_filled(t, schema) for t in (contexts, pa.table(single), pa.table(back))])

    def sort_contexts(table: pa.Table) -> pa.Table:
        contexts, single, back = (table.filter(pc.is_valid(table[c])) for c in ("context", "codes", "common"))
        schema = pa.schema([("part", pa.int64()), ("context", pa.int64()), ("marks", pa.binary()), ("strings", pa.binary()),
                            ("common", pa.binary())])
        out = [_filled(back.select(["part", "common"]), schema)]
        if len(contexts):
            found = repeated_strings(contexts["before"].to_pylist(), contexts["after"].to_pylist(), contexts["times"].to_numpy(), length)
            some = pa.array([bool(f.any()) for f in found])
            # No bits at all: every string of the run is repeated.
            marks = pa.array([b"" if f.all() else np.packbits(f).tobytes() for f in found], pa.binary())
            marked = pa.table({"part": contexts["part"], "context": contexts["context"], "marks": marks})
            out.append(_filled(marked.filter(some), schema))
        if len(single):
            own = _unpacked(single["codes"], "V16")
            totals = _totals(own, _unpacked(single["code_times"], "u2"))
            strings = pa.array([d[t > 1].tobytes() for d, t in zip(own, totals)], pa.binary())
            out.append(_filled(pa.table({"part": single["part"], "strings": strings}), schema))
        return pa.concat_tables(out)

    def remove(table: pa.Table, marks: pa.Table) -> pa.Table:
        sorted_ones = marks.filter(pc.is_valid(marks["context"]))
        known = dict(zip(sorted_ones["context"].to_numpy().view(np.uint64).tolist(), sorted_ones["marks"].to_pylist()))
        singly = {a for own in _unpacked(marks["common"].drop_null(), "u8") for a in own.tolist()}
        repeated = np.sort(np.frombuffer(b"".join(marks["strings"].drop_null().to_pylist()), dtype="V16"))
        removed, spans, digests, kept = [], [], [], []
        for data, ends, _ in _chunks(table):
            change = np.zeros(len(data) + 1, dtype=np.int32)
            anchors, place, first, last = anchor_runs(data, ends, length) if known or len(repeated) else ((),) * 4
            for anchor, p, a, b in zip(*(np.asarray(x).tolist() for x in (anchors, place, first, last))):
                key, around = _context_key(data, p, a, b, length)
                if anchor in singly and key not in known:
                    same = _among(_digests(around, length), repeated)
                    known[key] = (b"" if same.all() else np.packbits(same).tobytes()) if same.any() else None
                found = known.get(key)
                if found is None:
                    continue
                if found:
                    starts = a + np.flatnonzero(np.unpackbits(np.frombuffer(found, dtype=np.uint8), count=b - a + 1))
                    change[starts] += 1
                    change[starts + length] -= 1
                else:
                    change[a] += 1
                    change[b + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            begins = ends - np.diff(ends, prepend=0)
            for a, b in zip(begins.tolist(), ends.tolist()):
                own = gone[a:b]
                rest = data[a:b][~own].tobytes()
                removed.append(int(own.sum()))
                spans.append(int(np.count_nonzero(own[1:] & ~own[:-1])) + bool(len(own) and own[0]))
                digests.append(hashlib.sha256(rest).hexdigest())
                if keep_bytes:
                    kept.append(rest)
        out = {"doc_id": table["doc_id"], "n_bytes": table["n_bytes"], "n_removed": pa.array(removed, pa.int64()),
               "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
        return pa.table(out | ({"kept": pa.array(kept, pa.binary())} if keep_bytes else {}))

    by_part = rows.groupBy("part")
    anchors = by_part.applyInArrow(list_anchors, "bucket long, part long, codes binary, code_times binary")
    repeated = anchors.groupBy("bucket").applyInArrow(match_anchors, "part long, anchors binary, common binary")
    contexts = by_part.cogroup(repeated.groupBy("part")).applyInArrow(
        cut_contexts, "bucket long, part long, context long, before binary, after binary, times int, "
        "codes binary, code_times binary, common binary")
    marks = contexts.groupBy("bucket").applyInArrow(
        sort_contexts, "part long, context long, marks binary, strings binary, common binary")
    return by_part.cogroup(marks.groupBy("part")).applyInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_bytes)
