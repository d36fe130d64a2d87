"""Splitting and folding of text, as Spark columns and for Python workers.

Both forms agree: only the letters A to Z change when text is lower-cased, and words are the
runs between the ASCII white-space characters (tab to carriage return, and space).
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: One or more characters other than ASCII white space, for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

#: Maps each byte of UTF-8 text to itself, and A-Z to a-z.
LOWER_BYTES = bytes(range(256)).lower()


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of UTF-8 ``text``."""
    return text.translate(LOWER_BYTES).split() if text else []


def word_bytes(kept: str) -> np.ndarray:
    """What each byte of UTF-8 text becomes: the ASCII characters ``kept`` and all bytes of other
    characters stay, with A-Z lower-cased, and the rest becomes a space."""
    held = [b if b >= 128 or chr(b) in kept else 32 for b in range(256)]
    return np.frombuffer(bytes(held).lower(), np.uint8)


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts whose texts have ``most_bytes`` together; a longer text is a part by itself."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.StringArray, table: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """All words of ``texts`` in a row, and where each text's begin (one number more than texts).

    ``table`` gives the byte that each byte of the text becomes; white space parts words. No text
    may be null.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    mapped = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(table[data]))
    words = pc.ascii_split_whitespace(mapped)
    flat = words.flatten()
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    counts = np.append(0, np.cumsum(real))
    first = counts[words.offsets.to_numpy() - words.offsets[0].as_py()]
    return (flat if real.all() else flat.filter(pa.array(real))), first
