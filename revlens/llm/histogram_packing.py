"""Packing by the histogram of lengths, the shortest sequence first.

Pieces of equal length are interchangeable, so sequences are planned for counts
per length, not for pieces. Lengths are placed from long to short; each piece
goes to the shortest sequence so far if it fits there, else it opens a new one.
A packing pattern is a range of sequences filled alike, and all pieces of one
length are placed at once by raising the shortest patterns to a common level.
The plan then meets the pieces by their rank within their length.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.batches import buffer_of, map_slices, saved, texts, word_codes
from revlens.llm.packing import load_tokenizer

CAPACITY = 4096
END_ID = 2
# Words whose ids one Python worker remembers, about 100 MB.
REMEMBERED = 400_000
TOGETHER = 512
BREAK = "<|endoftext|>"  # special token: what stands around it is encoded apart

_KIND = np.zeros(256, dtype=np.uint8)  # of ASCII characters: letter, digit, other mark
for _c in range(33, 127):
    _KIND[_c] = 1 if chr(_c).isalpha() else 2 if chr(_c).isdigit() else 3


def _split_marks(text: pa.Array) -> pa.Array:
    """The texts with ASCII letters, digits and marks set apart by spaces, and in lower case.

    The tokenizer parts and lowers them in the same way, so no id changes, but far
    fewer distinct words are left. Two things stay: apostrophes, which may belong to the
    letters after them, and capitals before other than ASCII characters, which may combine.
    """
    raw, offsets = buffer_of(text)
    kind, quote = _KIND[raw], raw == 39
    apart = (kind[:-1] != kind[1:]) & (kind[:-1] > 0) & (kind[1:] > 0) & ~quote[:-1] & ~quote[1:]
    begins = np.zeros(len(raw) + 1, dtype=bool)
    begins[offsets] = True
    cuts = np.flatnonzero(apart & ~begins[1:-1]) + 1 if len(raw) else np.zeros(0, dtype=np.int64)
    capital = (raw >= 65) & (raw <= 90)
    capital[:-1] &= raw[1:] < 128
    data = np.insert(np.where(capital, raw + 32, raw).astype(np.uint8), cuts, 32)
    ends = (offsets + np.searchsorted(cuts, offsets)).astype(np.int32)
    return pa.StringArray.from_buffers(len(text), pa.py_buffer(ends), pa.py_buffer(data))


class WordIds:
    """Token ids of words, kept from one call to the next: ``ids[at[w]: at[w] + size[w]]`` for word number w."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.size = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word; new words are encoded, many at a time."""
        if len(self.number) > REMEMBERED:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        joined = [BREAK.join(new[i: i + TOGETHER]) + BREAK for i in range(0, len(new), TOGETHER)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), dtype=np.uint32)
        ends = np.flatnonzero(ids == self.tokenizer.token_to_id(BREAK))
        self.size = np.append(self.size, np.diff(ends, prepend=-1) - 1)
        self.ids = np.append(self.ids, np.delete(ids, ends))
        self.number.update(zip(new, range(len(self.number), len(self.size))))
        return np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(load_tokenizer(path))


def token_ids(text: pa.Array, known: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each text followed by ``END_ID``, end to end, and the offsets of the texts.

    No token reaches over white space, so a text's ids are those of its words.
    Texts that spell out a special token are encoded whole.
    """
    n = len(text)
    special = pc.match_substring(text, "<|").to_numpy(zero_copy_only=False)
    codes, ends, words = word_codes(_split_marks(pc.if_else(pa.array(special), "", text)))
    numbers = known.numbers(words.to_pylist())
    size, at = known.size[numbers], (np.cumsum(known.size) - known.size)[numbers]
    whole = [e.ids for e in known.tokenizer.encode_batch_fast(text.filter(pa.array(special)).to_pylist(), add_special_tokens=False)]
    flat = np.concatenate([known.ids, np.fromiter(chain.from_iterable(whole), dtype=np.uint32), [END_ID]]).astype(np.uint32)
    # Units of a text: its words, the text itself if encoded whole, and the end.
    whole_size = np.zeros(n, dtype=np.int64)
    whole_size[special] = list(map(len, whole))
    size = np.concatenate([size, whole_size, [1]])
    at = np.concatenate([at, len(known.ids) + np.cumsum(whole_size) - whole_size, [len(flat) - 1]])
    last = np.repeat(ends[1:], 2)
    units = np.insert(codes.astype(np.int64), last, np.stack([len(words) + np.arange(n), np.full(n, len(size) - 1)], 1).ravel())
    lengths = size[units]
    stops = np.cumsum(lengths)
    ids = flat[np.repeat(at[units] - stops + lengths, lengths) + np.arange(int(lengths.sum()))]
    return ids, np.concatenate([[0], stops])[np.concatenate([[0], ends[1:] + 2 * np.arange(1, n + 1)])]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``start``, ``length``, ``ids_crc32`` and ``doc_tokens`` of each document.

    A document ends with ``END_ID``. Only longer ones are cut, into full pieces and a
    last one with the rest. A missing text counts as empty and gives one piece of one
    token. ``with_ids`` adds the token ids.
    """

    def cut(batch: pa.RecordBatch) -> dict:
        ids, offsets = token_ids(batch["text"], _word_ids(tokenizer_path))
        total = np.diff(offsets)
        count = -(-total // capacity)
        doc = np.repeat(np.arange(len(total)), count)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * capacity
        length = np.minimum(total[doc] - start, capacity)
        at = offsets[doc] + start
        raw = memoryview(ids.astype("<u4").tobytes())
        out = {"doc_id": batch["doc_id"].take(pa.array(doc)), "start": start, "length": length,
               "ids_crc32": np.array([zlib.crc32(raw[4 * a: 4 * (a + n)]) for a, n in zip(at, length)], dtype=np.int64),
               "doc_tokens": total[doc]}
        if with_ids:
            out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32)))
        return out

    return map_slices(texts(docs), cut, "start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids)


def _copies(length: int, number: int, gap: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, int]:
    """Pieces of one length for each pattern, placed one by one into the shortest sequence; and how many more
    sequences, of those with the largest gap left, take one each."""
    low, high = length - 1, int(gap.max(initial=length - 1))  # the largest gap left
    while low < high:
        level = (low + high) // 2
        if (count * np.maximum(0, -((level - gap) // length))).sum() <= number:
            high = level
        else:
            low = level + 1
    copies = np.maximum(0, -((low - gap) // length))
    return copies, min(number - int((count * copies).sum()), int(count[gap - copies * length == low].sum()) if low >= length else 0)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, from the number of pieces per length.

    Rows of (length, first rank, pieces, first sequence, pieces per sequence, offset): the
    piece of rank first + i goes to sequence first + i // per sequence. Each length adds
    at most three patterns, and a pattern holds few different lengths, as they add up to
    at most ``capacity``; so the plan's size is bounded, however many pieces there are.
    """
    patterns = np.zeros((3, 0), dtype=np.int64)  # gap, sequences, first sequence
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        gap, count, first = patterns
        copies, more = _copies(length, counts[length], gap, count)
        if more:
            shortest = np.flatnonzero(gap - copies * length == (gap - copies * length).max())
            before = np.cumsum(count[shortest]) - count[shortest]
            extra = np.clip(more - before, 0, count[shortest])
            copies[shortest[extra == count[shortest]]] += 1
            for k in shortest[(extra > 0) & (extra < count[shortest])]:  # at most one pattern is split
                part = int(extra[shortest == k][0])
                patterns = np.append(patterns, [[gap[k]], [part], [first[k]]], axis=1)
                copies = np.append(copies, copies[k] + 1)
                patterns[1:, k] += [-part, part]
        left = counts[length] - int((patterns[1] * copies).sum())
        each = capacity // length
        for number, own in ((left // each, each), (1, left % each)):
            if number and own:
                patterns = np.append(patterns, [[capacity], [number], [opened]], axis=1)
                copies, opened = np.append(copies, own), opened + number
        used = copies > 0
        gap, count, first = patterns[:, used]
        pieces = count * copies[used]
        runs.append(np.stack([np.full(len(gap), length), np.cumsum(pieces) - pieces, pieces, first, copies[used], capacity - gap], axis=1))
        patterns[0] -= copies * length
        patterns = patterns[:, patterns[0] > 0]
    return np.concatenate(runs) if runs else np.zeros((0, 6), dtype=np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Pieces are ranked within their length and the partition that they were stored in, so
    no length, however common, is ranked by one task. Full pieces need no rank: each is a
    sequence of its own, with a negative number.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    # The key is stored, as it could come out differently if computed again.
    rows = saved(pieces.select(F.struct(*columns).alias("piece"), F.monotonically_increasing_id().alias("key")))
    rows = rows.select("piece", "key", F.shiftright("key", 33).alias("share"), F.col("piece.length").alias("length"))
    short = rows.where(F.col("length") < capacity)
    shares = short.groupBy("length", "share").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # under ``capacity`` rows
    runs = spark.createDataFrame(plan(counts, capacity).tolist(), "run_length long, first_rank long, n_pieces long, "
                                 "first_sequence long, each long, first_offset long")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy("key")) - 1
    ranked = (short.withColumn("own", own).join(shares.select("length", "share", before.alias("before")), ["length", "share"])
              .withColumn("rank", F.col("own") + F.col("before")))
    placed = ranked.join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first_rank"))
                         & (F.col("rank") < F.col("first_rank") + F.col("n_pieces")))
    place = F.col("rank") - F.col("first_rank")
    placed = placed.select("piece.*", (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
                           (F.col("first_offset") + place % F.col("each") * F.col("length")).alias("offset"))
    full = rows.where(F.col("length") == capacity).select("piece.*", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.union(full)
