"""Text expressions: length, punctuation, word-cloud words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, in code-point order.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(c: str | Column) -> Column:
    """Length in Unicode code points; NULL stays NULL."""
    return F.char_length(_col(c))


def strip_punctuation(c: str | Column) -> Column:
    """Deletes ASCII punctuation and puts nothing in its place ('well-made' -> 'wellmade')."""
    return F.regexp_replace(_col(c), r"\p{Punct}", "")


def cloud_words(c: str | Column, stop_words: list[str] = ()) -> Column:
    """Words as a word cloud counts them.

    Maximal runs of letters, digits and apostrophes, lower-cased. Words made
    only of digits and stop words (compared lower-cased) are dropped, then a
    final "'s" is removed. NULL text gives NULL.
    """
    runs = F.transform(F.regexp_extract_all(_col(c), F.lit(r"([\p{L}\p{N}']+)"), 1), F.lower)
    stops = sorted({w.lower() for w in stop_words})

    def keep(w: Column) -> Column:
        cond = ~w.rlike(r"^[0-9]+$")
        if stops:
            cond = cond & ~w.isin(stops)
        return cond

    kept = F.filter(runs, keep)
    cut = F.transform(kept, lambda w: F.regexp_replace(w, r"'s$", ""))
    return F.filter(cut, lambda w: F.length(w) > 0)
