"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents become pieces of at most ``capacity`` tokens. Pieces of equal length
are interchangeable, so the bulk-synchronous best fit works on ranges of
pieces: lengths are taken from long to short; each round, all pieces of one
length look for the smallest gap that holds them (their successor), the lowest
ranks win the gaps there are, the gaps shrink, and the rest goes on to the
next larger gap or opens new sequences. Only the number of pieces per length,
at most ``capacity`` counts, takes part in these rounds. Ranking the pieces
and placing them is distributed work.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.batches import map_slices, saved, texts

CAPACITY = 2048
END_ID = 0
TOGETHER = 512
PER_SHARE = 500_000
# Words whose ids one Python worker remembers, about 200 MB.
REMEMBERED = 1_000_000
# Two white-space characters around or before a cut at a space would be read differently apart.
_ENTANGLED = r"[\t-\r \x{85}\p{Z}] ([\t-\r \x{85}\p{Z}]|$)|<\|endoftext\|>"


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer, once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def _opens_word(tokenizer: Tokenizer) -> np.ndarray:
    """Which ids begin with a space, written \u0120 in the vocabulary."""
    opens = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    opens[[i for token, i in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
    return opens


def _encode(tokenizer: Tokenizer, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts end to end, and their number for each part."""
    found = [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
    size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(size.sum())), size


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word with a space before it, and their number.

    Words are encoded ``TOGETHER`` at a time and told apart by their spaces. Those that
    begin with white space, which could join with a word's end, go alone.
    """
    alone = pc.match_substring_regex(words, r"^([\t-\r \x{85}\p{Z}]|$)").to_numpy(zero_copy_only=False)
    size = np.zeros(len(words), dtype=np.int64)
    plain = words.filter(pa.array(~alone)).to_pylist()
    ids, _ = _encode(tokenizer, [" " + " ".join(plain[i: i + TOGETHER]) for i in range(0, len(plain), TOGETHER)])
    size[~alone] = np.diff(np.append(np.flatnonzero(_opens_word(tokenizer)[ids]), len(ids)))
    own, size[alone] = _encode(tokenizer, [" " + w for w in words.filter(pa.array(alone)).to_pylist()])
    out = np.empty(len(ids) + len(own), dtype=np.uint32)
    rare = np.repeat(alone, size)
    out[rare], out[~rare] = own, ids
    return out, size


class _KnownWords:
    """Ids of the words seen so far, end to end, and their number for each word."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.size = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each of these distinct words; only new ones are encoded."""
        if len(self.number) > REMEMBERED:
            self.forget()
        listed = words.to_pylist()
        new = [w for w in listed if w not in self.number]
        ids, size = _encode_words(self.tokenizer, pa.array(new, pa.string()))
        self.number.update(zip(new, range(len(self.size), len(self.size) + len(new))))
        self.ids, self.size = np.append(self.ids, ids), np.append(self.size, size)
        return np.fromiter(map(self.number.__getitem__, listed), dtype=np.int64, count=len(listed))


@lru_cache(maxsize=2)
def _known_words(tokenizer: Tokenizer) -> _KnownWords:
    return _KnownWords(tokenizer)


def token_ids(text: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each text followed by ``END_ID``, end to end, and the offsets of the texts.

    The byte-level vocabulary keeps a single space with the word after it, so
    distinct words are encoded once and remembered for later arrays.
    """
    n = len(text)
    words = pc.split_pattern(text, " ")
    ends = words.offsets.to_numpy().astype(np.int64)
    coded = words.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    distinct = coded.dictionary
    plain = ~pc.match_substring_regex(text, _ENTANGLED).to_numpy(zero_copy_only=False)
    first = ends[:-1]
    # The first word of a text has no space before it; an entangled text is one unit.
    own = [text[i].as_py() if not plain[i] else distinct[codes[first[i]]].as_py() for i in range(n)]
    known = _known_words(tokenizer)
    numbers = known.numbers(distinct)
    own_ids, own_size = _encode(tokenizer, own)
    flat = np.concatenate([known.ids, own_ids, [END_ID]]).astype(np.uint32)
    size = np.concatenate([known.size, own_size, [1]])
    at = np.cumsum(size) - size
    units = numbers[codes]
    units[first] = len(known.size) + np.arange(n)
    text_of = np.repeat(np.arange(n), np.diff(ends))
    keep = plain[text_of]
    keep[first] = True
    units, text_of = units[keep], text_of[keep]
    units = np.insert(units, np.searchsorted(text_of, np.arange(n), side="right"), len(size) - 1)
    text_of = np.sort(np.concatenate([text_of, np.arange(n)]))
    lengths = size[units]
    stops = np.cumsum(lengths)
    ids = flat[np.repeat(at[units] - stops + lengths, lengths) + np.arange(int(stops[-1]) if n else 0)]
    return ids, np.concatenate([[0], np.cumsum(np.bincount(text_of, lengths, n))]).astype(np.int64)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, each document ending with ``END_ID``.

    Only longer documents are cut, into full pieces; the first piece takes the
    remainder. A missing text counts as empty and gives one piece of one token.
    ``with_ids`` adds the token ids.
    """

    def cut(batch: pa.RecordBatch) -> dict:
        ids, offsets = token_ids(batch["text"], load_tokenizer(tokenizer_path))
        size = np.diff(offsets)
        count = -(-size // capacity)
        doc = np.repeat(np.arange(len(size)), count)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        head = size - (count - 1) * capacity
        start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
        length = np.where(piece == 0, head[doc], capacity)
        at = offsets[doc] + start
        raw = memoryview(ids.astype("<u4").tobytes())
        out = {"doc_id": batch["doc_id"].take(pa.array(doc)), "piece": piece.astype(np.int32), "start": start,
               "length": length,
               "ids_crc32": np.array([zlib.crc32(raw[4 * a: 4 * (a + n)]) for a, n in zip(at, length)], dtype=np.int64)}
        if with_ids:
            out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)).astype(np.int32)),
                                                  pa.array(ids.astype(np.int32)))
        return out

    return map_slices(texts(docs), cut, "piece int, start long, length long, "
                                 "ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places ranges of equally long pieces, longest first, each into the smallest gap that holds it.

    Returns (length, first rank, number of pieces, first sequence, offset):
    the piece of rank first + i goes to sequence first + i.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges of sequences (first, number)
    sizes: list[int] = []
    opened = 0

    def add(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            k = bisect_left(sizes, length)
            if k < len(sizes):
                gap = sizes[k]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[k]
            else:
                gap = capacity
                first, number = opened, -(-left // (capacity // length))
                opened += number
            each = gap // length  # a gap stays the smallest that fits until it is too small
            full = min(number, left // each)
            rest = min(left - full * each, each - 1) if full < number else 0
            for j in range(each):
                placed = full + (j < rest)
                if placed:
                    runs.append((length, rank, placed, first, capacity - gap + j * length))
                    rank += placed
            left -= full * each + rest
            add(gap - each * length, first, full)
            if rest:
                add(gap - rest * length, first + full, 1)
            add(gap, first + full + bool(rest), number - full - bool(rest))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY, per_share: int = PER_SHARE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    A full piece is a sequence by itself and needs no place. The others are
    ranked within their length, in shares of about ``per_share`` pieces, so that
    no length, however common, is ranked by one task.
    """
    spark = pieces.sparkSession
    columns = [*pieces.columns, "sequence_id", "offset"]
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()))
    alone = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")})
    # At most one count per length for the driver, and one row per length and share to every task.
    counts = {r["length"]: r["count"] for r in pieces.where(F.col("length") < capacity).groupBy("length").count().collect()}
    shares = spark.createDataFrame([(length, n // per_share + 1) for length, n in counts.items()], "length long, shares long")
    shared = pieces.join(F.broadcast(shares), "length").withColumn("share", F.pmod("row", "shares"))
    parts = shared.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    runs = spark.createDataFrame(best_fit(counts, capacity),
                                 "run_length long, first_rank long, n_pieces long, first_sequence long, offset long")
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy("row")) - 1
    ranked = (shared.withColumn("own_rank", own)
              .join(F.broadcast(parts.select("length", "share", before.alias("before"))), ["length", "share"])
              .withColumn("rank", F.col("own_rank") + F.col("before")))
    rank = F.col("rank")
    placed = ranked.join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & (rank >= F.col("first_rank"))
                         & (rank < F.col("first_rank") + F.col("n_pieces")))
    placed = placed.withColumn("sequence_id", F.col("first_sequence") + rank - F.col("first_rank"))
    return placed.select(columns).union(alone.select(columns))
