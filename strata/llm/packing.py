"""Packing tokenized documents into training sequences of near-equal length.

Documents are cut into pieces, and the pieces of a stretch of documents are dealt to windows by
multiway differencing: every piece starts as a partial partition of its own; the two partial
partitions with the largest differences between windows merge, the fullest windows of one with
the emptiest of the other, until one is left. If a window then exceeds the capacity, the stretch
gets one window more. A stretch holds a bounded number of tokens, so tasks need bounded memory
and no rows are exchanged.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import WordTokenizer
from strata.session import read_table

#: Tokens in a sequence, and sequences packed together.
CAPACITY = 2048
WINDOWS = 16
#: The longest piece in a stretch's first part and in the rest, and the first part's share: large
#: pieces are dealt first, and small ones level the windows.
PIECE, SMALL_PIECE, LARGE_SHARE = 512, 32, 0.93
#: Tokens left free in each window of a stretch, so that small differences between them fit.
SLACK = 16
#: Id that ends each document.
END_ID = 1


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Deals items to ``windows`` windows of near-equal sums; returns the items' positions in each."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, i, sums, [(i,), *[()] * (windows - 1)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, sums, held = heapq.heappop(heap)
        _, _, others, theirs = heap[0]
        sums = sums + others[::-1]
        order = np.argsort(-sums, kind="stable")
        merged = [held[j] + theirs[-1 - j] for j in order.tolist()]
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), i, sums, merged))
    return [list(x) for x in heap[0][3]] if heap else [[] for _ in range(windows)]


def packed(sizes: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Windows of at most ``capacity``, as few as differencing finds; no item may exceed it."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = balanced_windows(sizes, windows)
        if all(sum(sizes[i] for i in w) <= capacity for w in dealt):
            return [w for w in dealt if w]
        windows += 1


PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    Each document is its token ids, then ``END_ID``; null and empty texts are that id alone. Every
    id lies in one piece. Rows that repeat an id are packed each. ``ids`` holds the piece's ids as
    little-endian 32-bit numbers, ``start`` the number of ids of the document before it, and
    ``offset`` its place in the sequence. Sequences are to be padded to ``capacity``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        room = WINDOWS * (capacity - SLACK)
        stretch: list[tuple] = []
        held = 0

        def placed(windows: list[list[tuple]]) -> list[tuple]:
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for doc_id, start, ids, total in window:
                    out.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            return out

        def dealt() -> list[tuple]:
            return placed([[stretch[i] for i in w] for w in packed([len(x[2]) for x in stretch], capacity)])

        for batch in batches:
            out = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokenizer(batch["text"])):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                at = len(ids) // capacity * capacity
                out += placed([[(doc_id, i, ids[i : i + capacity], len(ids))] for i in range(0, at, capacity)])
                while at < len(ids):
                    n = min(PIECE if held < LARGE_SHARE * room else SMALL_PIECE, len(ids) - at, room - held)
                    stretch.append((doc_id, at, ids[at : at + n], len(ids)))
                    at, held = at + n, held + n
                    if held == room:
                        out += dealt()
                        stretch, held = [], 0
                if len(out) >= 10_000:
                    yield _batch(out)
                    out = []
            yield _batch(out)
        yield _batch(dealt())

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(pack, PACKED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in PACKED.split(", ")])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, schema)], schema=schema)


def packing_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed with the 49k-word vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing_digests(pack_documents(read_table(spark, folder, "documents"), path))
