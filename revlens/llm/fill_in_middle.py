"""Fill-in-the-middle training texts: a document's middle moves behind what surrounds it.

Each text is cut at two of its line borders. An indexable skip list over the
lines finds them: its express lanes skip many lines at once and carry how many
lines and how many code points they skip, so that going down the lanes by the
lines passed ends at the exact code point.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import buffer_of, map_slices, texts

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
FAN = 16  # lines under a link of the first express lane, links under one of the next


class SkipList:
    """Lines of one text, found by rank."""

    def __init__(self, points: np.ndarray):
        """``points`` are the code points of each line."""
        self.lanes = [(np.ones(len(points), dtype=np.int64), points)]
        while len(self.lanes[-1][0]) > FAN:
            at = np.arange(0, len(self.lanes[-1][0]), FAN)
            self.lanes.append(tuple(np.add.reduceat(width, at) for width in self.lanes[-1]))

    def point(self, rank: int) -> int:
        """Code points before the line of this rank; those of the whole text for the rank after the last."""
        link = passed = points = 0
        for lines, widths in reversed(self.lanes):
            while link < len(lines) and passed + lines[link] <= rank:
                passed += int(lines[link])
                points += int(widths[link])
                link += 1
            link *= FAN
        return points


def line_widths(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all lines, text after text, each with its line break; and the offsets of the texts' lines."""
    raw, offsets = buffer_of(text)
    ends = np.union1d(np.flatnonzero(raw == 10) + 1, offsets[1:])
    ends = ends[ends > 0]
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return np.diff(points[ends], prepend=0), np.searchsorted(ends, offsets, side="right")


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Per document its ``output``, the ``form`` of it, the lines ``n``, ``prefix_chars`` and ``middle_chars``.

    Two line borders, any of them equally likely, end the prefix and the middle. Form
    ``psm`` is prefix, suffix, middle, each after its mark; ``spm`` has the suffix first.
    Form ``plain`` is the text as it was: for ``100 - percent`` in a hundred documents, for
    empty or missing texts, and for texts that hold a mark themselves. All choices follow
    from a digest of the seed and the document's id (nothing for a missing one), so they
    are the same in every run, and rows that share an id are cut by the same numbers.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    rows = texts(docs)
    rows = rows.select("doc_id", "text", F.struct(*draws).alias("draws"))

    def transform(batch: pa.RecordBatch) -> dict:
        text, (first, second, third, fourth) = batch["text"], (d.to_pylist() for d in batch["draws"].flatten())
        widths, at = line_widths(text)
        marked = reduce(pc.or_, (pc.match_substring(text, mark) for mark in MARKS)).to_pylist()
        out: dict[str, list] = {c: [] for c in ("n", "form", "prefix_chars", "middle_chars", "output")}
        for i, whole in enumerate(text.to_pylist()):
            n = int(at[i + 1] - at[i])
            form, prefix, middle, output = "plain", None, None, whole
            if n and not marked[i] and third[i] % 100 < percent:
                lines = SkipList(widths[at[i]: at[i + 1]])
                a, b = sorted(lines.point(draw[i] % (n + 1)) for draw in (first, second))
                prefix, middle = a, b - a
                if fourth[i] % 100 < suffix_first_percent:
                    form, output = "spm", f"{SUFFIX}{whole[b:]}{PREFIX}{whole[:a]}{MIDDLE}{whole[a:b]}"
                else:
                    form, output = "psm", f"{PREFIX}{whole[:a]}{SUFFIX}{whole[b:]}{MIDDLE}{whole[a:b]}"
            for column, value in zip(out.values(), (n, form, prefix, middle, output)):
                column.append(value)
        return out

    return map_slices(rows, transform, "n long, form string, prefix_chars long, middle_chars long, output string").drop("draws")


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    parts = F.split(output, "|".join(MARKS), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


MIDDLE_LAST_DOCUMENTS_SQL = r"""
WITH cut AS (
  SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS lines,
         sha256('7:' || coalesce(doc_id::VARCHAR, '')) AS digest
  FROM documents),
drawn AS (
  SELECT *, len(lines) AS n, [('0x' || substr(digest, 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS draws FROM cut),
parts AS (
  SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS a, greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS b,
         CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') THEN 'plain' WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn),
joined AS (
  SELECT *, array_to_string(lines[1:a], '') AS prefix, array_to_string(lines[a + 1:b], '') AS middle,
         array_to_string(lines[b + 1:], '') AS suffix
  FROM parts)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
              ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256, sha256(text) AS restored_sha256
FROM joined
"""
