"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps the
measurements and one failure bit per rule, so that a new policy (a versioned
set of rules) or the question "what would we keep without rule X" is answered
with bitwise operations on the ledger, not by reading the texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import buffer_of, map_slices, sums_between, texts, word_codes

WINDOW = 8
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_marks", "n_stutters"]

# Failure conditions over the measures; the position is the bit, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "exclamations": "10 * n_marks > 3 * n_words",
    "stutter": "10 * n_stutters > 2 * n_words",
    "repeated_lines": "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 25 * n_words",
}
BASE = ("few_words", "repeated_windows")

# Versions of the policy: a document is kept if it fails none of the rules named.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": BASE,
    "v2": tuple(RULES),
}


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(characters)] = 1
    return table


_SYMBOL, _MARK = _table(SYMBOLS), _table(b"!")
_WORD_CHAR = np.array([(b & 0xC0) != 0x80 and b not in SPACES for b in range(256)], dtype=np.uint8)


def repeated_window_words(codes: np.ndarray, offsets: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """For each text, its words that lie in a window of ``width`` words found twice or more in the text."""
    n = len(codes)
    inside = np.zeros(n + 1, dtype=np.int64)
    if n >= width:
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts = np.flatnonzero(text_of[: n - width + 1] == text_of[width - 1:])
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        key = text_of[starts].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        for k in range(width):
            key = (key ^ mixed[starts + k]) * np.uint64(0xBF58476D1CE4E5B9)
            key ^= key >> np.uint64(31)
        order = np.argsort(key, kind="stable")
        twin = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        a, b = starts[order[twin]], starts[order[twin + 1]]
        same = text_of[a] == text_of[b]
        for k in range(width):  # equal keys are compared word by word
            same &= codes[a + k] == codes[b + k]
        first = np.unique(np.concatenate([a[same], b[same]]))
        np.add.at(inside, first, 1)
        np.add.at(inside, first + width, -1)
    return sums_between(np.cumsum(inside[:-1]) > 0, offsets)


def _line_measures(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, and those of them equal to an earlier line of the same text."""
    lists = pc.split_pattern(text, "\n")
    lines, n = lists.flatten(), len(text)
    text_of = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    worded = pc.greater(pc.binary_length(pc.ascii_trim(lines, characters=SPACES.decode())), 0)
    text_of = text_of[worded.to_numpy(zero_copy_only=False)]
    codes = lines.filter(worded).dictionary_encode().indices.to_numpy()
    distinct = np.unique(text_of.astype(np.int64) << 32 | codes)
    n_lines = np.bincount(text_of, minlength=n)
    return n_lines, n_lines - np.bincount(distinct >> 32, minlength=n)


def _measure(batch: pa.RecordBatch) -> dict:
    text = batch["text"]
    codes, offsets, _ = word_codes(text)
    raw, at = buffer_of(text)
    n_lines, n_dup_lines = _line_measures(text)
    stutter = np.zeros(len(codes), dtype=np.uint8)
    stutter[1:] = codes[1:] == codes[:-1]
    stutter[offsets[:-1][np.diff(offsets) > 0]] = 0
    return {
        "n_words": np.diff(offsets),
        "word_chars": sums_between(_WORD_CHAR[raw], at),
        "n_symbols": sums_between(_SYMBOL[raw], at),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": repeated_window_words(codes, offsets),
        "n_lines": n_lines,
        "n_marks": sums_between(_MARK[raw], at),
        "n_stutters": sums_between(stutter, offsets),
    }


def policy_mask(rules: tuple[str, ...]) -> int:
    """Bits of the rules named."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in rules)


def rule_ledger(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, the measures and ``failed_rules`` (bit i set: rule i failed).

    A missing text counts as an empty one, which fails ``few_words``. Repeated
    rows each get their own ledger row; a missing id stays missing.
    ``whole_rows`` keeps each document in the column ``row``.
    """
    measured = map_slices(texts(docs, whole_rows), _measure, ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails none of the rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(rules))) == 0


def ablation(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule removes."""
    rules = POLICIES[policy]
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(rules)))
    counts = ledger.agg(*(
        F.struct(F.count_if(failed.bitwiseAND(F.lit(policy_mask((rule,)))) != 0).alias("n_failed"),
                 F.count_if(failed == policy_mask((rule,))).alias("n_failed_alone")).alias(rule)
        for rule in rules))
    return counts.select(F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), f"{rule}.n_failed", f"{rule}.n_failed_alone") for rule in rules))).alias("r")
    ).select("r.*")


def score_documents(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """The ledger with the verdicts of the base rules and of a policy."""
    ledger = rule_ledger(docs)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(BASE + POLICIES[policy]).alias("kept"),
        "failed_rules", F.lit(policy).alias("policy"))


def passing_documents(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """The documents that a policy keeps, as they are."""
    return rule_ledger(docs, whole_rows=True).where(passes(BASE + POLICIES[policy])).select("row.*")
