"""Benchmark passages in documents, found by greedy string tiling.

A document holds a benchmark item if common word sequences (tiles) cover most
of the item, in whatever order they stand in the document. Documents that
share no seed of ``MIN_WORDS`` words with an item are never compared with it.
In scripts that put no spaces between words, each character is a word. Items
of fewer than ``MIN_WORDS`` words have no seed and are looked for as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import map_slices, one_array, texts, word_codes

MIN_WORDS = 5
# Shorter items stand in ordinary text by chance, so they count only where they are the whole text.
MIN_INSIDE = 3
COVERAGE = 0.8
# Benchmark text handled at once; a larger benchmark is worked off in blocks of about this size.
BLOCK_CHARS = 8 << 20

_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def spaced(text: pa.Array) -> pa.Array:
    """The texts with spaces around each character of a script that is written without them."""
    some = pc.match_substring_regex(text, _UNSPACED)
    return pc.if_else(some, pc.replace_substring_regex(pc.if_else(some, text, ""), f"({_UNSPACED})", r" \1 "), text)


def plain_words(words: list[str]) -> list[str]:
    """Words without case and without punctuation at their ends; nothing is left of pure punctuation."""
    out = []
    for word in words:
        if not word.isalnum():
            a, b = 0, len(word)
            while a < b and not word[a].isalnum():
                a += 1
            while b > a and not word[b - 1].isalnum():
                b -= 1
            word = word[a:b]
        out.append(word.casefold())
    return out


class RunningHash:
    """Karp-Rabin hashes of a word sequence: any window's hash from two running sums."""

    def __init__(self, codes: np.ndarray, reach: int):
        """``reach`` is the length of the longest sequence that hashes are compared with."""
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(reach, _BASE)]))
        terms = (codes + 3).astype(np.uint64) * powers[: len(codes)]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(terms)])
        self.lift = powers[::-1]

    def windows(self, width: int) -> np.ndarray:
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.lift[:n]


def tiles(item: np.ndarray, text: np.ndarray, shortest: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in item, place in text, length) of common sequences, longest first.

    No word of either side is in two tiles. Equally long ones are taken in the
    order of their place in the text, then in the item.
    """
    reach = max(len(item), len(text))
    of_item, of_text = RunningHash(item, reach), RunningHash(text, reach)
    used_item, used_text = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)
    found = []
    for width in range(min(len(item), len(text)), shortest - 1, -1):
        wanted, there = of_item.windows(width), of_text.windows(width)
        for j in np.flatnonzero(np.isin(there, wanted)):
            if used_text[j: j + width].any():
                continue
            for i in np.flatnonzero(wanted == there[j]):
                if not used_item[i: i + width].any() and (item[i: i + width] == text[j: j + width]).all():
                    used_item[i: i + width] = used_text[j: j + width] = True
                    found.append((int(i), int(j), width))
                    break
    return found


class Benchmark:
    """Items as word codes, and where each seed (``MIN_WORDS`` words in a row) stands in them."""

    def __init__(self, ids: pa.Array, texts: list[str]):
        self.vocabulary: dict[str, int] = {}
        self.ids, self.items = ids, []
        places = defaultdict(list)
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        for text in spaced(pa.array(texts, pa.string())).to_pylist():
            words = [w for w in plain_words(text.split()) if w]
            codes = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words], dtype=np.int64)
            for i, seed in enumerate(_seeds(codes).tolist()):
                places[seed].append((len(self.items), i))
            if 0 < len(codes) < MIN_WORDS:
                self.short[len(codes)][tuple(codes.tolist())].append(len(self.items))
            self.items.append(codes)
        self.places = dict(places)
        self.short = {width: dict(own) for width, own in self.short.items()}
        self.seeds = np.array(sorted(places), dtype=np.uint64)


def _seeds(codes: np.ndarray, width: int = MIN_WORDS) -> np.ndarray:
    n = max(0, len(codes) - width + 1)
    seeds = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        seeds = seeds * _BASE + (codes[k: k + n] + 3).astype(np.uint64)
    return seeds


def _short_items(codes: np.ndarray, text_of: np.ndarray, benchmark: Benchmark) -> set[tuple[int, int]]:
    """(text, item) for the items of fewer than ``MIN_WORDS`` words that stand in a text word for word."""
    found = set()
    sizes = np.bincount(text_of) if len(text_of) else []
    for width, items in benchmark.short.items():
        seeds = _seeds(codes, width)
        wanted = _seeds(np.array([list(item) for item in items], dtype=np.int64).ravel(), width)[::width]
        for j in np.flatnonzero(np.isin(seeds, wanted)).tolist():
            own = text_of[j]
            if own == text_of[j + width - 1] and (width >= MIN_INSIDE or sizes[own] == width):
                found.update((int(own), item) for item in items.get(tuple(codes[j: j + width].tolist()), []))
    return found


def _covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Words that lie in a seed at one of the places."""
    inside = np.zeros(length, dtype=bool)
    for k in range(MIN_WORDS):
        inside[starts + k] = True
    return inside


def held_items(text: pa.Array, benchmark: Benchmark, coverage: float) -> list[list[tuple[int, float, int]]]:
    """For each text the benchmark items it holds: (position in the benchmark, share covered, number of tiles)."""
    codes, offsets, words = word_codes(spaced(text))
    plain = plain_words(words.to_pylist())
    known = np.array([benchmark.vocabulary.get(w, -1) if w else -2 for w in plain], dtype=np.int64)
    codes = known[codes] if len(codes) else np.zeros(0, dtype=np.int64)
    text_of = np.repeat(np.arange(len(text)), np.diff(offsets))[codes > -2]
    codes = codes[codes > -2]  # bare punctuation is no word
    seeds = _seeds(codes)
    n = len(seeds)
    whole = text_of[:n] == text_of[len(codes) - n:]
    for k in range(MIN_WORDS):
        whole &= codes[k: k + n] >= 0
    at = np.flatnonzero(whole)
    at = at[np.isin(seeds[at], benchmark.seeds)]
    out: list[list[tuple[int, float, int]]] = [[] for _ in range(len(text))]
    for own, item in sorted(_short_items(codes, text_of, benchmark)):
        out[own].append((item, 1.0, 1))
    for own in np.split(at, np.flatnonzero(np.diff(text_of[at])) + 1) if len(at) else []:
        shared = defaultdict(lambda: (set(), []))
        for j, seed in zip(own.tolist(), seeds[own].tolist()):
            for item, i in benchmark.places[seed]:
                shared[item][0].add(i)
                shared[item][1].append(j)
        for item, (in_item, in_text) in sorted(shared.items()):
            wanted = benchmark.items[item]
            # Every tile consists of shared seeds, so they bound what tiles can cover.
            if _covered(np.array(sorted(in_item)), len(wanted)).sum() < coverage * len(wanted):
                continue
            places = np.unique(in_text)
            lo, hi = places[0], places[-1] + MIN_WORDS
            inside = _covered(places - lo, hi - lo)
            part = np.where(inside, codes[lo:hi], -1)
            part = part[inside | np.concatenate([[False], inside[:-1]])]  # one gap mark between shared stretches
            found = tiles(wanted, part)
            share = sum(t[2] for t in found) / len(wanted)
            if share >= coverage:
                out[text_of[own[0]]].append((item, share, len(found)))
    return out


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``BLOCK_CHARS`` characters, each small enough to hand to every task."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // BLOCK_CHARS)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).orderBy("item_id", "text").toArrow()
        yield Benchmark(one_array(rows["item_id"]), rows["text"].to_pylist())


def contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(``doc_id``, ``item_id``, ``coverage``, ``n_tiles``) for each benchmark item that a document holds.

    Clean documents have no row. Missing or empty texts are clean. Items of fewer than
    ``MIN_WORDS`` words must stand in the document word for word, and those of fewer than
    ``MIN_INSIDE`` words must be all of it, as they can't be told from chance otherwise.
    """
    kind = dict(benchmark.dtypes)["item_id"]
    found = docs.select("doc_id", F.lit(None).cast(kind).alias("item_id"), F.lit(0.0).alias("coverage"),
                        F.lit(0).alias("n_tiles")).limit(0)
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def find(batch: pa.RecordBatch, shared=shared) -> dict:
            held = [(i, *x) for i, own in enumerate(held_items(batch["text"], shared.value, coverage)) for x in own]
            row, item, share, number = (pa.array([h[k] for h in held], kind) for k, kind in
                                        enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int32())))
            return {"doc_id": batch["doc_id"].take(row), "item_id": shared.value.ids.take(item), "coverage": share,
                    "n_tiles": number}

        found = found.union(map_slices(texts(docs), find, f"item_id {kind}, coverage double, n_tiles int"))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, as they are."""
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batch: pa.RecordBatch, shared=shared) -> dict:
            return {"clean": [not x for x in held_items(batch["text"], shared.value, coverage)]}

        docs = map_slices(texts(docs, whole_rows=True), clean, "clean boolean").where("clean").select("row.*")
    return docs
