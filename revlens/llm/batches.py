"""Shared helpers: documents in bounded Arrow slices, words as integer codes, saved intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.session import storage_root

# Text handled at once by one Python worker; numpy temporaries take about ten times as much.
SLICE_BYTES = 6 << 20


def texts(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """(``doc_id``, ``text``) of the documents with a missing text read as empty.

    Other columns are left out, so none can clash with an operator's own;
    ``whole_rows`` keeps each document's row as it is in one column, ``row``.
    """
    row = [F.struct(*(docs[c] for c in docs.columns)).alias("row")] if whole_rows else []
    return docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"), *row)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each slice holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < batch.num_rows:
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Runs ``function`` on bounded slices of documents; it returns the columns of ``schema``.

    All columns but the text go along. A function that returns another number
    of rows than it got returns those columns too.
    """
    own = df.drop("text").schema
    added = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = function(part)
            kept = {c: found.get(c, part[c]) for c in own.names}
            yield pa.RecordBatch.from_pydict(kept | {c: found[c] for c in added.names})

    return df.mapInArrow(run, StructType(own.fields + added.fields))


def saved(df: DataFrame) -> DataFrame:
    """The same rows read from a reliable checkpoint in the shared folder, so that no later job computes them again."""
    spark: SparkSession = df.sparkSession
    storage_root(spark)
    return df.checkpoint()


def one_array(column: pa.ChunkedArray) -> pa.Array:
    """A collected column as a single array."""
    joined = column.combine_chunks()
    return joined.chunk(0) if isinstance(joined, pa.ChunkedArray) else joined


def buffer_of(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array without nulls, and the offsets of its values in them."""
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int32)[text.offset: text.offset + len(text) + 1]
    data = text.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range [offsets[i], offsets[i + 1])."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def word_codes(text: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words (runs of anything but ASCII white space) of each text.

    Returns a code for each word, the offsets of each text's words, and the
    distinct words that the codes stand for.
    """
    lists = pc.ascii_split_whitespace(text)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(real)])
    coded = words.filter(pa.array(real)).dictionary_encode()
    return coded.indices.to_numpy(), ends[offsets - offsets[0]], coded.dictionary
