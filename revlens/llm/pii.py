"""Personal data in texts: exact forms by pattern, looser ones by a sequence model.

Patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers. A conditional random field over word shapes, trained from the
small labelled table below, adds what is written otherwise (phone numbers
without a country code, spelled-out addresses) where no pattern matched. It
reads every word of each line with enough digits for a phone number or with an
at sign in any of its spellings; no other line can hold a span it may report.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import map_slices, texts
from revlens.llm.crf import ChainModel

KINDS = ("email", "ip", "card", "phone")

# Made-up examples. [kind words] marks personal data; everything else is ordinary text.
EXAMPLES = """
call me at [phone 555-0134] after six
call [phone (555) 010-7788] for a table
phone [phone 555 010 4471] or write
tel [phone 020 7946 0018] until noon
tel: [phone 0151 555 0199] at night
my number is [phone 555.010.2231] now
reach her on [phone (212) 555-0142] today
fax [phone 1-800-555-0175] any time
mobile [phone 07700 900 123] is best
text [phone 555-010-3345] with the code
write to [email jane.roe(at)example.org] soon
mail [email sam_poe[at]example.com] for details
send it to [email kim@localhost] please
email [email lee(at)mail.example.net] or call
call [phone (555) 010 - 4482] for a table
my number is [phone 555 - 010 - 6613] now
ring [phone 555 - 0172] before ten
reach her on [phone ( 212 ) 555 0163] today
numbers are [phone 555-0121] or [phone 555-0190] here
mail [email tom (at) example.org] for details
write to [email ann [AT] example.com] soon
send it to [email bob_lee (at) mail (dot) example (dot) net] please
email [email eve @ example.com] or call
write to [email ida at example dot com] soon
my address is [email max dot roe at example dot org] now
contact [email uma AT mail DOT example DOT net] with questions
reach him under [email lia at example.org] today
[email ben at example dot net] is my address
[email sue at example dot com]
or try [email gus at example.net] instead
the years 1998 and 2004 were dry
in 2013 we sold 12,500 units
page 112 of volume 3
version 2.0.1 of the licence
version 10.4.2.1 is out
chapter 12.4.7 covers it
order 55501 shipped on 2015-03-04
the score was 21-14 at half time
between 1914-1918 and later
it costs $19.99 or 20 euros
at 10:30 or 11:45 sharp
room 404 on floor 4
number 4417123456789112 is a serial
part 0045-2231-99 fits
invoice 2016-000431 is paid
item 7788990011223344 in stock
code 9981 2231 7710 4452 expired
the ratio is 3.14159 or so
meet @ noon
follow @reader for more
isbn 978-3-16-148410-0 sold out
born 04/05/1981 in spring
lines 100-250 were cut
model 555-x is new
row 12 34 56 78 of the table
open 1998 - 2004 and 2010 - 2013 only
pages 100 - 250 and 300 - 420 were cut
the score was 21 - 14 and then 35 - 28 at half time
look at the dot on the map
she stared at a dot in the sky
he aimed at one dot after another
read more at example.com every day
find us at www.example.org or in town
the files are at example.net for now
we met at noon.Then it rained
sold @ 20 euros each
""".strip().splitlines()

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OPEN, _CLOSE = r"[(\[{<][ \t]*", r"[ \t]*[)\]}>]"
# Every address has one of these: an at sign, the word in brackets, or the bare word before a name with a dot.
_AT = rf"@|{_OPEN}at{_CLOSE}"
_AT_NAME = rf"\bat[ \t]+[^\s.(\[{{<]+(?:\.|[ \t]+(?:\.|dot)[ \t]+|[ \t]*{_OPEN}dot{_CLOSE}[ \t]*)[^\s.]"
_SIGN = rf"(?i)[0-9]|{_AT}|{_AT_NAME}"
_SIGNS = re.compile(_SIGN)
_ADDRESS = re.compile(rf"(?i){_AT}|{_AT_NAME}")
_WHOLE_ADDRESS = re.compile(rf"(?i)\w[ \t]*(?:{_AT})[ \t]*\w|\w[ \t]+{_AT_NAME}")
# Words between white space. Marks that stand alone in a number belong to it, as do spaces within brackets.
_WORD = re.compile(rf"(?i)(?:{_OPEN}(?:at|dot){_CLOSE}|\([ \t]+(?=[0-9])|(?<=[0-9])[ \t]+\)"
                   r"|(?<=[0-9)])[ \t]+[-‐-―−./]+[ \t]+(?=[0-9(])|[^ \t-\r])+")
_ROLES = {"@": "@", "at": "at", "(at)": "(at)", "dot": "dot", ".": "dot", "(dot)": "(dot)"}
_ROUND = str.maketrans("[{<]}>", "((()))")
PHONE_DIGITS = range(7, 16)
BLOCK_CHARS = 1 << 19  # text whose words the model labels at once


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterable[tuple[int, int]]:
    """Addresses around each @: the name before it runs back to the first other character."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything the patterns find, by start, then kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def shape(word: str) -> str:
    """A word's shape: digits as their number, letters as x, dashes as one kind, other characters as they are."""
    out = re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 9)}>", word)
    return re.sub(r"[‐-―−]", "-", re.sub(r"[^\W0-9_]+", "x", out))


def _plain(word: str) -> str:
    """A word in lower case with round brackets only, without spaces inside and punctuation around it."""
    word = re.sub(r"[ \t]+", "", word).lower().translate(_ROUND)
    return word if word in _ROLES else word.lstrip(",;:!?\"'").rstrip(".,;:!?\"'")


def features(words: list[str]) -> Iterator[list[str]]:
    """What the model sees of each word: itself, its shape, and the words around it."""
    plain = [_plain(word) for word in words]
    roles = ["^"] * 3 + [_ROLES.get(word) or shape(word) for word in plain] + ["$"] * 3
    for i, word in enumerate(plain):
        before = plain[i - 1] if i else "^"
        yield ["bias", f"word={word if word.isalpha() else ''}", f"before={before if before.isalpha() else roles[i + 2]}",
               f"digits={min(sum(map(str.isdigit, word)), 12)}", f"marks={''.join(sorted(set(word) & set('@.()[]-+/:$%')))}",
               *(f"{k - 3}={roles[i + k]}" for k in range(7))]


@lru_cache(maxsize=4)
def train(examples: tuple[str, ...] = tuple(EXAMPLES)) -> ChainModel:
    """Fits the model to examples with marked personal data."""
    sequences = []
    for line in examples:
        text, marked, done = "", [], 0
        for m in re.finditer(r"\[(email|phone) ((?:\[[^]]*\]|[^]])*)\]", line):
            text += line[done: m.start()]
            marked.append((len(text), m[1]))
            text, done = text + m[2], m.end()
            marked.append((len(text), "other"))
        text += line[done:]
        words = list(_WORD.finditer(text))
        labels = [next((kind for at, kind in reversed(marked) if at <= m.start()), "other") for m in words]
        sequences.append((list(features([m[0] for m in words])), labels))
    names = {f for tokens, _ in sequences for token in tokens for f in token}
    return ChainModel(["other", "email", "phone"], names).fit(sequences)


def _plausible(kind: str, span: str) -> bool:
    return sum(map(str.isdigit, span)) in PHONE_DIGITS if kind == "phone" else bool(_WHOLE_ADDRESS.search(span))


def _lines(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each line that can hold a plausible span."""
    end = 0
    for sign in _SIGNS.finditer(text):
        if sign.start() < end:
            continue
        start = text.rfind("\n", end, sign.start()) + 1 or end
        end = text.find("\n", sign.start())
        end = len(text) if end < 0 else end
        if sum(map(str.isdigit, text[start:end])) >= PHONE_DIGITS[0] or _ADDRESS.search(text, start, end):
            yield start, end


def _labelled_spans(text: str, words: list[tuple[int, int]], labels: list[str],
                    known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Plausible spans of equally labelled words, apart from the known ones. Numbers in a row that are too long for one count singly."""
    known = [(s, e) for s, _, e in known if s < words[-1][1] and e > words[0][0]]
    labels = ["other" if any(s < b and e > a for s, e in known) else label for (a, b), label in zip(words, labels)]
    for label, group in groupby(range(len(words)), key=labels.__getitem__):
        if label == "other":
            continue
        own = [words[i] for i in group]
        whole = (own[0][0], own[-1][1])
        for start, end in [whole] if _plausible(label, text[slice(*whole)]) else own:
            end = start + len(text[start:end].rstrip(".,;:!?\"'"))
            if _plausible(label, text[start:end]):
                yield start, KINDS.index(label), end


def personal_spans(text: list[str], model: ChainModel) -> list[list[tuple[int, int, int]]]:
    """Spans (start, kind, end) of each text: the patterns' and, apart from those, the model's."""
    exact = [pattern_spans(own) for own in text]
    out = [list(found) for found in exact]
    # Lines of like length go together, as the model pads them to the longest.
    lines = sorted(((b - a, k, a, b) for k, own in enumerate(text) for a, b in _lines(own)), reverse=True)
    while lines:
        n = max(1, BLOCK_CHARS // lines[0][0])
        block, lines = lines[:n], lines[n:]
        words = [[m.span() for m in _WORD.finditer(text[k], a, b)] for _, k, a, b in block]
        labels = model.decode([features([text[k][a:b] for a, b in own]) for (_, k, _, _), own in zip(block, words)])
        for (_, k, _, _), own, found in zip(block, words, labels):
            out[k] += _labelled_spans(text[k], own, found, exact[k])
    return [sorted(found) for found in out]


def span_list(spans: list[tuple[int, int, int]]) -> str:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _by_text(batch: pa.RecordBatch) -> tuple[list[int], list[str]]:
    """The few texts that can hold personal data at all: those with a digit or an at sign in any spelling."""
    there = pc.match_substring_regex(batch["text"], _SIGN).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(there)
    return rows.tolist(), batch["text"].take(pa.array(rows)).to_pylist()


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each pattern, a digest of those, and all spans as text.

    Places are in characters, the end excluded. A missing text counts as
    empty: no spans. Repeated rows and rows without an id each get their row.
    """

    def find(batch: pa.RecordBatch) -> dict:
        n = batch.num_rows
        counts = np.zeros((len(KINDS), n), dtype=np.int64)
        digests, spans = [hashlib.sha256(b"").hexdigest()] * n, [""] * n
        rows, own = _by_text(batch)
        for i, text, found in zip(rows, own, personal_spans(own, train())):
            exact = pattern_spans(text)
            for _, kind, _ in exact:
                counts[kind, i] += 1
            digests[i] = hashlib.sha256(span_list(exact).encode()).hexdigest()
            spans[i] = span_list(found)
        return {f"n_{kind}": counts[k] for k, kind in enumerate(KINDS)} | {"base_sha256": digests, "spans": spans}

    return map_slices(texts(docs), find, ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string")


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def masked_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in their text, and ``n_chars``, if there, brought up to date."""

    def clean(batch: pa.RecordBatch) -> dict:
        out = [None] * batch.num_rows
        rows, own = _by_text(batch)
        for i, text, spans in zip(rows, own, personal_spans(own, train())):
            if spans:
                out[i] = mask(text, spans)
        return {"masked": pa.array(out, pa.string())}

    found = map_slices(texts(docs, whole_rows=True), clean, "masked string")
    changed = {"text": F.coalesce("masked", "row.text")}
    if "n_chars" in docs.columns:
        kind = dict(docs.dtypes)["n_chars"]
        changed["n_chars"] = F.when(F.col("masked").isNull(), F.col("row.n_chars")).otherwise(F.length("masked").cast(kind))
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
