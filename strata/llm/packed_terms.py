"""Counts of terms as packed numbers, sorted and added up in whole arrays.

A term of up to 8 bytes is one 64-bit number and one of up to 16 bytes two, so they sort by radix,
16 bits at a time; longer terms lie in buckets of their own by length and sort as bytes. All three
orders are that of UTF-8. Runs of sorted counts travel between tasks as bytes, one row for each bucket
of terms, and are merged where a bucket's rows meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Entries that are merged before they leave a task, at least.
TOGETHER = 2_000_000

RUNS = "bucket int, width int, terms binary, labels binary, n binary, docs binary"


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows whose least significant column comes first."""
    order = None
    for column in columns:
        for digit in column.view(np.uint16).reshape(len(column), -1).T:
            if len(digit) and (digit != digit[0]).any():
                by = np.argsort(digit if order is None else digit[order], kind="stable")
                order = by if order is None else order[by]
    return np.arange(len(columns[0])) if order is None else order


def _order(terms: np.ndarray, labels: np.ndarray | None) -> np.ndarray:
    """Orders rows by term, then by label."""
    width = terms.shape[1]
    first = [] if labels is None else [labels]
    if width <= 2:
        return radix_order(first + [np.ascontiguousarray(terms[:, i]) for i in reversed(range(width))])
    order = radix_order(first) if first else np.arange(len(terms))
    text = np.ascontiguousarray(terms[order]).astype(">u8").view(f"S{8 * width}").ravel()
    return order[np.argsort(text, kind="stable")]


@dataclass
class Run:
    """Different ``(term, label)`` in order, with how often each occurs and in how many documents.

    ``terms`` has a row of as many numbers as the terms are wide.
    """

    terms: np.ndarray
    labels: np.ndarray
    n: np.ndarray
    docs: np.ndarray

    @classmethod
    def merged(cls, runs: list[Run]) -> Run:
        """One run with the counts of several of the same width."""
        terms, labels, n, docs = (np.concatenate([getattr(r, c) for r in runs]) for c in ("terms", "labels", "n", "docs"))
        if not len(terms):
            return runs[0]
        order = _order(terms, labels)
        terms, labels = terms[order], labels[order]
        start = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]).any(axis=1) | (labels[1:] != labels[:-1])))
        return cls(terms[start], labels[start], np.add.reduceat(n[order], start), np.add.reduceat(docs[order], start))

    @classmethod
    def counted(cls, terms: np.ndarray, label: np.ndarray, doc: np.ndarray) -> Run:
        """Counts occurrences of terms; documents ascend, and so do their labels."""
        order = _order(terms, None)
        terms, label, doc = terms[order], label[order], doc[order]
        other = (terms[1:] != terms[:-1]).any(axis=1)
        entry = np.flatnonzero(np.append(True, other | (label[1:] != label[:-1])))
        new_doc = np.append(True, other | (doc[1:] != doc[:-1]))
        return cls(terms[entry], label[entry], np.diff(np.append(entry, len(terms))), np.add.reduceat(new_doc.astype(np.int64), entry))

    def part(self, rows: np.ndarray | slice) -> Run:
        return Run(self.terms[rows], self.labels[rows], self.n[rows], self.docs[rows])

    def by_bucket(self, buckets: int) -> Iterator[tuple[int, Run]]:
        """The run in parts, by a hash of the term."""
        mixed = np.zeros(len(self.terms), np.uint64)
        for column in self.terms.T:
            mixed = (mixed ^ column ^ (column >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        for rows in np.split(order, cuts):
            if len(rows):
                yield int(bucket[rows[0]]), self.part(rows)


def packed(words: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which words have each width, and their packed terms; empty words have none."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    start, size = ends[:-1], np.diff(ends)
    data = np.append(np.frombuffer(words.buffers()[2] or b"", np.uint8), np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    width = (size + 7) // 8
    width = np.where(width > 2, 1 << np.ceil(np.log2(np.maximum(width, 1))).astype(np.int64), width)
    for wide in np.flatnonzero(np.bincount(width)) if len(width) else ():
        if not wide:
            continue
        at = np.flatnonzero(width == wide)
        terms = np.empty((len(at), wide), np.uint64)
        for i in range(wide):
            left = np.clip(size[at] - 8 * i, 0, 8)
            spare = (8 * (8 - np.maximum(left, 1))).astype(np.uint64)
            terms[:, i] = np.where(left > 0, eight[np.minimum(start[at] + 8 * i, len(eight) - 1)] >> spare << spare, 0)
        yield at, terms


def unpacked(terms: np.ndarray) -> list[str]:
    """The text of packed terms."""
    text = np.ascontiguousarray(terms).astype(">u8").view(f"S{8 * terms.shape[1]}").ravel()
    return [t.decode() for t in text.tolist()]


class Merger:
    """Holds runs by width and merges them when they have grown to twice what the last merge left."""

    def __init__(self):
        self.runs: dict[int, list[Run]] = {}
        self.held, self.limit = 0, TOGETHER

    def add(self, run: Run) -> None:
        self.runs.setdefault(run.terms.shape[1], []).append(run)
        self.held += len(run.terms)
        if self.held > self.limit:
            self.runs = {width: [Run.merged(runs)] for width, runs in self.runs.items()}
            self.held = sum(len(r[0].terms) for r in self.runs.values())
            self.limit = max(TOGETHER, 2 * self.held)

    def take(self) -> Iterator[Run]:
        """The merged runs, one for each width; none are held afterwards."""
        runs, self.runs, self.held = self.runs, {}, 0
        for held in runs.values():
            yield Run.merged(held)


def to_rows(runs: Iterator[Run], buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs as rows of ``RUNS``."""
    for run in runs:
        parts = list(run.by_bucket(buckets))
        columns = [pa.array([b for b, _ in parts], pa.int32()), pa.array([run.terms.shape[1]] * len(parts), pa.int32())]
        columns += [pa.array([getattr(r, c).tobytes() for _, r in parts], pa.binary()) for c in ("terms", "labels", "n", "docs")]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "width", "terms", "labels", "n", "docs"])


def from_rows(batch: pa.RecordBatch) -> Iterator[tuple[int, Run]]:
    """The runs in rows of ``RUNS``, with their buckets."""
    for bucket, width, terms, labels, n, docs in zip(*(c.to_pylist() for c in batch.columns)):
        yield bucket, Run(np.frombuffer(terms, np.uint64).reshape(-1, width), np.frombuffer(labels, np.uint32), *(np.frombuffer(x, np.int64) for x in (n, docs)))
