"""Source differences, middle-last texts and histogram packing against direct computations."""

from __future__ import annotations

import heapq
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import fill_in_middle, histogram_packing, jobs, source_divergence
from tests.compare import assert_same, duck

# Made-up texts: words that share parts, languages without a repeated word, sources without any.
DOCUMENTS = [(i, text, lang, source) for i, (text, lang, source) in enumerate([
    ("red Red RED blue", "en", "a"), ("red blue-blue", "en", "b"), ("blue red é É", "en", "a"), ("é é green", "en", "b"), ("é1é", "en", None),
    ("", "en", "c"), (None, "en", "d"), ("uno dos", "es", "a"), ("tres", "es", "b"), (None, None, None), ("mot " * 50, "fr", "a"),
    ("mot", "fr", "a"), ("mot", "fr", "b"), ("mot", "fr", "b"), ("mot autre", "fr", "Z"), ("autre", "fr", "Z"), ("autre", "fr", "z")])]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.length(term).cast("long"), lambda term: F.lit(1).cast("long")])
def test_source_differences_however_many_words_share_a_digest(spark, tmp_path, digest):
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string, source string")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents")
    con = duck(str(tmp_path))
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tmp_path}/documents/*.parquet')")
    assert assert_same(source_divergence.divergence(docs, digest=digest), con, source_divergence.SOURCE_DIFFERENCES_SQL) > 30


def test_source_differences_of_whole_tables(spark, odd_dir):
    assert_same(jobs.source_differences(spark, odd_dir), duck(odd_dir), source_divergence.SOURCE_DIFFERENCES_SQL)


def test_counts_are_handed_on_in_portions():
    docs = pa.record_batch({"lang": ["x"] * 300, "source": [1, 2, 3] * 100, "text": [f"w{chr(97 + i % 26)} w{chr(97 + i % 7)} w" for i in range(300)]})
    portions = list(source_divergence.counted(iter([docs.slice(k, 10) for k in range(0, 300, 10)]), 20))
    assert len(portions) > 5
    total = Counter()
    for row in (r for p in portions for r in p.to_pylist()):
        total[row["term"]] += sum(row["n"])
    assert total == Counter(w for text in docs["text"].to_pylist() for w in text.split())


def test_shares_are_exact():
    rng = random.Random(2)
    pairs = [(a, b) for b in (3, 10**6 + 3, 8 * 10**15 + 1) for a in [1, b, *(rng.randint(1, b) for _ in range(50))]]
    found = source_divergence.shares(*(np.array(x, dtype=np.int64) for x in zip(*pairs)))
    assert found.tolist() == [1 + 10**9 * a // b for a, b in pairs]


def test_middle_last_documents(spark, odd_dir):
    assert_same(jobs.middle_last_documents(spark, odd_dir), duck(odd_dir), fill_in_middle.MIDDLE_LAST_DOCUMENTS_SQL)


def test_restoring_the_text_of_every_form(spark):
    texts = [None, "", "\n", "\n\n", "one line", "a\nb\r\nc d\n\ne", "has <M> in it\nand more", "<\nP>\nS>\n<<\n", "\U0001F600é\n" * 3000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 20)] + [(None, "x\ny")], "doc_id long, text string")
    found = fill_in_middle.fill_in_middle(docs, percent=80).withColumn("back", fill_in_middle.original_text(F.col("output"), F.col("form")))
    forms = Counter()
    for r in found.collect():
        text = "x\ny" if r.doc_id is None else texts[r.doc_id % len(texts)] or ""
        assert r.back == text
        assert r.n == len(text.split("\n")) - (not text or text.endswith("\n"))
        assert (r.form == "plain") == (r.prefix_chars is None)
        if r.prefix_chars:
            assert text[r.prefix_chars - 1] == "\n" or r.prefix_chars == len(text)
        forms[r.form] += 1
    assert set(forms) == {"plain", "psm", "spm"}


def test_skip_list_finds_every_rank():
    widths = np.random.default_rng(1).integers(1, 50, 5000)
    lines = fill_in_middle.SkipList(widths)
    assert len(lines.lanes) > 3
    assert [lines.point(k) for k in range(5001)] == [0, *np.cumsum(widths).tolist()]


def test_plan_fills_like_placing_one_piece_at_a_time():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([8, 16, 50, 100])
        mean = rng.choice([3, 10, 40])
        counts = Counter(min(capacity, 1 + int(rng.expovariate(1 / mean))) for _ in range(rng.choice([1, 5, 50, 400])))
        want: list[int] = []
        for length in sorted(counts.elements(), reverse=True):
            shortest = heapq.heappop(want) if want and want[0] + length <= capacity else 0
            heapq.heappush(want, shortest + length)
        placed, ranks = defaultdict(list), set()
        for length, rank, pieces, first, each, offset in histogram_packing.plan(counts, capacity).tolist():
            for i in range(pieces):
                placed[first + i // each].append((offset + i % each * length, length))
                ranks.add((length, rank + i))
        assert len(ranks) == sum(counts.values()) == sum(map(len, placed.values()))
        for own in placed.values():
            ends = np.cumsum([n for _, n in sorted(own)]).tolist()
            assert [o for o, _ in sorted(own)] == [0, *ends[:-1]]
        assert sorted(sum(n for _, n in own) for own in placed.values()) == sorted(want)


def test_plan_stays_small_however_many_pieces():
    counts = {n: 10**9 // n for n in range(1, 4096)}
    assert len(histogram_packing.plan(counts)) < 50_000


def test_token_ids_equal_the_tokenizers(tokenizer):
    rng = random.Random(3)
    # Made-up texts of characters that change when they meet: apostrophes, combining marks, special case rules.
    signs = ["a", "B", "H", "s", "t", "ll", "'", "'", ".", " ", "\n", "1", "é", "́", "̸", "̱", "=", "-", "ſ", "K", "Σ", "<", "|", ">", "<|endoftext|>"]
    texts = ["", "don't DON'T ('s", "\x00 \x85", *("".join(rng.choices(signs, k=rng.randint(1, 14))) for _ in range(20_000))]
    library = Tokenizer.from_file(tokenizer)
    ids, offsets = histogram_packing.token_ids(pa.array(texts), histogram_packing.WordIds(library))
    want = [e.ids + [2] for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want


def test_packing_by_length(spark, tokenizer):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcde", k=5)) for _ in range(rng.choice([0, 1, 20, 300, 3000]))) for _ in range(200)]
    texts += [None, "long " * 4095, "long " * 4096, "long " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    library = Tokenizer.from_file(tokenizer)
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for r in histogram_packing.pack(histogram_packing.token_pieces(docs, tokenizer, with_ids=True)).collect():
        by_doc[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, pieces = library.encode(text or "", add_special_tokens=False).ids + [2], sorted(by_doc[i], key=lambda r: r.start)
        assert [t for r in pieces for t in r.ids] == ids and {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == list(range(0, len(ids), 4096))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) for r in pieces)
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)]).tolist()
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 4096
