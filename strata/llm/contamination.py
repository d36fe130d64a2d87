"""Passages of test sets in training documents, by FM-indexes over the documents.

Every task indexes its documents shard by shard and searches all windows of the test items in each
index, from their last word to their first. The places found are merged into spans to remove. The
index leaves out words that no test item has, and stretches too short for any window, for nothing
can match there.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.fm_index import FmIndex
from strata.llm.rows import stored
from strata.llm.words import slices, split_words, word_bytes
from strata.session import read_table

#: Consecutive words of an item that make a document contaminated.
WINDOW = 10
#: Bytes of text that an index covers, but for a longer text, which has its own.
SHARD_BYTES = 8 << 20
#: Bytes of test items that a task holds; larger test sets are searched in several passes.
ITEM_BYTES = 32 << 20

#: Letters, digits and all other characters than ASCII make words.
TABLE = word_bytes(string.ascii_letters + string.digits)

FOUND = "doc_id long, text string, n_words long, spans array<struct<start: long, `end`: long>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass
class Windows:
    """The different windows of some items. ``codes`` holds one in each row, from the right; the items
    of window ``i`` are ``items[first[i] : first[i + 1]]``."""

    words: pa.StringArray
    codes: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    items: np.ndarray
    names: pa.StringArray

    @classmethod
    def of(cls, names: pa.StringArray, texts: pa.StringArray, window: int = WINDOW) -> Windows:
        """All windows of ``window`` words; an item of fewer words is one window."""
        words, first = split_words(texts, TABLE)
        coded = words.dictionary_encode()
        code = np.append(coded.indices.to_numpy() + 1, np.zeros(window, np.int64))
        counts = np.diff(first)
        lengths = np.minimum(counts, window)
        n = np.where(counts > 0, counts - lengths + 1, 0)
        item = np.repeat(np.arange(len(n)), n)
        start = first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
        place = np.arange(window) - (window - lengths[item])[:, None]
        rows = np.where(place >= 0, code[start[:, None] + np.maximum(place, 0)], 0).astype(np.int32)
        rows, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), item], axis=1), axis=0)
        ends = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))
        return cls(coded.dictionary, rows, (rows > 0).sum(axis=1), ends, pairs[:, 1], names)


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges in a row, and the range of each."""
    n = high - low
    of = np.repeat(np.arange(len(n)), n)
    return low[of] + np.arange(len(of)) - (np.cumsum(n) - n)[of], of


def _stretches(codes: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of at least ``least`` known words of one text, with a 0 after each, and the place of every word."""
    parted = np.zeros(len(codes) + 1, bool)
    parted[first] = True
    known = np.append(codes > 0, False)
    starts = np.flatnonzero(known & (parted | ~np.roll(known, 1)))
    ends = np.flatnonzero(np.roll(known, 1) & (parted | ~known))
    long = ends - starts >= least
    places, of = _ranges(starts[long], ends[long] + 1)
    kept = np.append(codes, 0)[places]
    kept[places == ends[long][of]] = 0
    return kept, places


def search(texts: pa.StringArray, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where windows stand in ``texts``: the first word of each text in the row of all words, the first and
    last word (exclusive) of each place, and pairs of a text and an item of which it has a window."""
    words, first = split_words(texts, TABLE)
    none = np.zeros(0, np.int64)
    if not len(windows.codes):
        return first, none, none, none, none
    codes = pc.fill_null(pc.add(pc.index_in(words, windows.words), 1), 0).to_numpy(zero_copy_only=False)
    kept, places = _stretches(codes, first, int(windows.lengths.min()))
    if not len(kept):
        return first, none, none, none, none
    index = FmIndex(kept, len(windows.words))
    rows, window = _ranges(*index.search(windows.codes, windows.lengths))
    start = places[index.locate(rows)]
    text = np.searchsorted(first, start, "right") - 1
    pairs = np.unique(text * len(windows.codes) + window)
    text_of, window_of = pairs // len(windows.codes), pairs % len(windows.codes)
    item, of = _ranges(windows.first[window_of], windows.first[window_of + 1])
    pairs = np.unique(text_of[of] * len(windows.names) + windows.items[item])
    return first, start, start + windows.lengths[window], pairs // len(windows.names), pairs % len(windows.names)


def _merged(first: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """For each text, the stretches of words that any place covers, counted from the text's first word."""
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    inside = np.cumsum(change) > 0
    parted = np.zeros(len(inside), bool)
    parted[first] = True
    start = np.flatnonzero(inside & (parted | ~np.roll(inside, 1)))
    end = np.flatnonzero(np.roll(inside, 1) & (parted | ~inside))
    base = first[np.searchsorted(first, start, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], fields=list(_SPANS.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first).astype(np.int32)), spans)


def _lists(owner: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """A list for each of ``n`` owners with its values."""
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), values.take(pa.array(order)))


def _find(docs: DataFrame, windows: Windows, last: bool) -> DataFrame:
    """Adds the spans and items of ``windows`` to those that ``docs`` has; the ``last`` call drops the texts."""
    held = docs.sparkSession.sparkContext.broadcast(windows)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SHARD_BYTES):
            n = batch.num_rows
            first, starts, ends, text, item = search(batch["text"], held.value)
            spans = batch["spans"].flatten()
            base = np.repeat(first[:-1], pc.list_value_length(batch["spans"]).to_numpy())
            starts, ends = (np.append(new, base + spans.field(k).to_numpy()) for k, new in enumerate((starts, ends)))
            owner = np.append(np.repeat(np.arange(n), pc.list_value_length(batch["items"]).to_numpy()), text)
            items = pa.concat_arrays([batch["items"].flatten(), held.value.names.take(pa.array(item))])
            texts = pa.nulls(n, pa.string()) if last else batch["text"]
            columns = [batch["doc_id"], texts, pa.array(np.diff(first)), _merged(first, starts, ends), _lists(owner, n, items)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "spans", "items"])

    return docs.mapInArrow(find, FOUND)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """Where ``window`` consecutive words of an item stand in each document.

    ``spans`` are the stretches of words to remove, counted from 0, with overlapping places merged,
    and ``items`` the ids of the items found, as text. An item with fewer words is found where all
    of them stand. A null text is empty; an empty item is found nowhere; an item's null id is an
    empty one. One row comes back for each row of ``docs``, repeated ids included; other columns are
    ignored. Copies of an item are found together.

    Tasks hold items of ``item_bytes`` at once. A larger test set is searched in parts, and the
    documents are written and read again for each.
    """
    tests = items.select(
        F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text")
    )
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // item_bytes + 1
    found = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start: long, `end`: long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for part in range(parts):
        held = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        names, texts = (pa.concat_arrays([pa.array([], pa.string()), *held[c].chunks]) for c in ("item", "text"))
        last = part == parts - 1
        found = _find(found, Windows.of(names, texts, window), last)
        if not last:
            found = stored(found, "passages")
    return found.select("doc_id", "n_words", "spans", F.array_distinct("items").alias("items"))


def contamination_report(found: DataFrame) -> DataFrame:
    """One row for each document searched: words inside spans, items found, and a digest of their ids."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def run_find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``."""
    return contamination_report(find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")))
