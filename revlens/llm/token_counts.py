"""Exact token counts of every prefix of a text, kept so that later questions need no tokenizer.

No token of a BPE vocabulary reaches over two neighbouring characters that
stand together in none of its pieces, so texts are cut there into words. The
count at a prefix is the count at the start of its last word plus the count of
that word's own prefix. The second comes from a dynamic program over the
prefixes of the distinct words, the first from a running sum. The whole count,
truncation and any token budget are then read from the array.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revlens.llm.batches import buffer_of, map_slices, texts

SPACE = "▁"  # how the library writes a space; this character itself reads as one
# Words, and pairs of neighbouring pieces, that one Python worker remembers: about 100 MB.
REMEMBERED = 400_000


class WordPrefixes:
    """Token counts of words' prefixes, kept from one call to the next.

    Those of word number w are ``tokens[at[w]: at[w] + size[w]]``, from its first character to the whole word.
    The vocabulary needs bytes to fall back on, for characters without a piece.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = frozenset(
            self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
            if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i) or self.model.is_unused(i)))
        self.longest = max(map(len, self.pieces))
        self.apart: dict[tuple[str, str], bool] = {}
        # Bytes that follow each other in a piece, or inside a character.
        self.joined = np.zeros((256, 256), dtype=bool)
        for piece in self.pieces:
            raw = np.frombuffer(piece.replace(SPACE, " ").encode(), dtype=np.uint8)
            self.joined[raw[:-1], raw[1:]] = True
        self.joined[:, 0x80:0xC0] = True
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.tokens, self.at, self.size = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each of these distinct words; the program runs for new words only."""
        if len(self.number) > REMEMBERED:
            self.forget()
        new = [w for w in words if w not in self.number]
        found = self.counts(new)
        self.number.update(zip(new, range(len(self.size), len(self.size) + len(new))))
        self.size = np.append(self.size, np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        self.at = np.cumsum(self.size) - self.size
        self.tokens = np.append(self.tokens, np.fromiter(chain.from_iterable(found), dtype=np.int32))
        return np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbouring pieces are left as they are when their text is encoded."""
        known = self.apart.get(pair)
        if known is None:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            # The line break keeps the library's own first space away from the pieces.
            known = self.model.encode("\n" + "".join(pair), out_type=str)[2:] == [p for p in pair if p]
            self.apart[pair] = known
        return known

    def counts(self, words: list[str]) -> list[list[int]]:
        """Tokens of every prefix of each word, from its first character to the whole word.

        The encoding of a prefix is that of a shorter prefix and one more piece,
        the only piece that stays apart from the last piece of the shorter one.
        Words are taken in order, so a beginning shared with the word before is not worked out again.
        """
        found: list[list[int]] = [[]] * len(words)
        before, last, counts = "", [""], [0]
        for i in sorted(range(len(words)), key=words.__getitem__):
            word = words[i].replace(" ", SPACE)
            same = next((k for k, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            del last[same + 1:], counts[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    piece = word[start:end]
                    if piece in self.pieces and self._stay_apart((last[start], piece)):
                        last.append(piece)
                        counts.append(counts[start] + 1)
                        break
                else:  # a character without a piece is written as its bytes, and joins with nothing
                    last.append("")
                    counts.append(counts[-1] + len(word[end - 1].encode()))
            before, found[i] = word, counts[1:]
        return found


@lru_cache(maxsize=2)
def load_prefixes(path: str) -> WordPrefixes:
    """The dynamic program of a tokenizer's file, once per process."""
    return WordPrefixes(path)


def _words(text: pa.Array, joined: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts cut between characters that no piece joins, and the offsets of each text's words.

    The library puts one space before a text, so each text has at least one word.
    """
    raw, offsets = buffer_of(pc.binary_join_element_wise(" ", pc.replace_substring(text, SPACE, " "), ""))
    begins = np.ones(len(raw), dtype=bool)
    begins[1:] = ~joined[raw[:-1], raw[1:]]
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw)).astype(np.int32)),
                                        pa.py_buffer(raw))
    return words, np.searchsorted(starts, offsets)


def prefix_tokens(text: pa.Array, program: WordPrefixes) -> pa.ListArray:
    """The token count at each prefix of each text, from the empty one to the whole text."""
    words, offsets = _words(text, program.joined)
    coded = words.dictionary_encode()
    word = program.numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    at, size = program.at[word], program.size[word]
    sums = np.append(0, np.cumsum(program.tokens[at + size - 1]))
    before = sums[:-1] - np.repeat(sums[offsets[:-1]], np.diff(offsets))  # tokens of the text's earlier words
    stops = np.append(0, np.cumsum(size))
    place = np.repeat(at - stops[:-1], size)
    place += np.arange(len(place))
    counts = program.tokens[place]
    counts += np.repeat(before.astype(np.int32), size)
    firsts = stops[offsets]
    counts[firsts[:-1]] = 0  # the library's own space stands for the empty prefix
    return pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(counts))


def prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document its bytes and, in ``prefix_tokens``, the token count of every prefix.

    The array begins with the empty prefix and ends with the whole text. A
    missing text counts as empty. Store this table once to answer any number of
    questions about lengths and budgets.
    """

    def count(batch: pa.RecordBatch) -> dict:
        return {"n_bytes": pc.binary_length(batch["text"]).cast("int64"),
                "prefix_tokens": prefix_tokens(batch["text"], load_prefixes(model_path))}

    return map_slices(texts(docs), count, "n_bytes long, prefix_tokens array<int>")


def _longest_prefix(budget: int) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens; a longer prefix can have fewer tokens."""
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("best"))
    best = F.aggregate("prefix_tokens", start, lambda s, n: F.struct(
        (s["at"] + 1).alias("at"), F.when(n <= budget, s["at"]).otherwise(s["best"]).alias("best")), lambda s: s["best"])
    fits = F.array_max("prefix_tokens") <= budget
    return F.when(fits, F.size("prefix_tokens") - 1).otherwise(best).cast("long")


def within_budget(counts: DataFrame, budget: int) -> DataFrame:
    """Characters of each document's longest prefix within ``budget`` tokens, from stored prefix counts."""
    return counts.select("doc_id", _longest_prefix(budget).alias("n_chars"))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document its bytes, exact tokens, whether they exceed ``limit``, and the longest prefix within it.

    All come from the prefix counts. ``limit_chars`` is the number of characters
    kept when the text is cut to the limit (the whole text if it fits). A missing
    text counts as empty: no bytes, no tokens.
    """
    tokens = F.element_at("prefix_tokens", -1).cast("long")
    return prefix_counts(docs, model_path).select(
        "doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"),
        _longest_prefix(limit).alias("limit_chars"))
