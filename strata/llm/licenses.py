"""Licence notices in documents, by matching statistics of a suffix automaton.

The templates' words form one generalised suffix automaton, which accepts every stretch of every
template. A text streams through it word by word; the automaton tells after each word how long a
stretch of some template ends there. Stretches that follow each other in the text and in one
template are chained into spans, and a span that covers enough of its template is a notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.license_texts import HEADERS, TEXTS
from strata.session import read_table

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of common licence notices, and whole texts and headers, with their labels.
NOTICES = {
    "licensed under the apache license version 2.0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "released under the mit license": "mit",
    "licensed under the creative commons attribution": "cc",
    "gnu lesser general public license": "lgpl",
    "this work is dedicated to the public domain": "public-domain",
} | {text: label for label, text in (TEXTS | HEADERS).items()}

#: Shortest stretch that joins a chain, most words left out between two stretches, and the share
#: of a notice that a span must cover.
LEAST_WORDS = 3
MOST_GAP = 6
LEAST_COVER = 0.8

#: Everything that parts words: ASCII other than letters and digits.
_PARTS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def license_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_PARTS).split() if text else []


class TemplateAutomaton:
    """A generalised suffix automaton over the words of several templates."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.templates = [license_words(t.encode()) for t in (*phrases, *notices)]
        self.labels = [*phrases.values(), *notices.values()]
        self.n_phrases = len(phrases)
        self.ids = {w: i + 1 for i, w in enumerate(sorted({w for t in self.templates for w in t}))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, template in enumerate(self.templates):
            state = 0
            for place, word in enumerate(template):
                state = self._extend(state, self.ids[word])
                self.ends[state].add((number, place + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        #: Phrases that end where each state does, those inside a longer stretch included.
        self.whole: list[list[int]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = [t for t, end in self.ends[state] if t < self.n_phrases and end == len(self.templates[t]) == self.length[state]]
            self.whole[state] = own + self.whole[self.link[state]]
        #: For each place in a notice where a state's words end, how many of them stand there; the notices
        #: that only its last words are in are included.
        self.long: list[dict[tuple[int, int], int]] = [{} for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            if self.length[state] >= LEAST_WORDS:
                own = {x: self.length[state] for x in self.ends[state] if x[0] >= self.n_phrases}
                self.long[state] = self.long[self.link[state]] | own
        #: Pairs of words that stand side by side in some template; all else breaks a match.
        self.beside = np.zeros((len(self.ids) + 1,) * 2, bool)
        for template in self.templates:
            for a, b in zip(template, template[1:]):
                self.beside[self.ids[a], self.ids[b]] = True

    def _new(self, length: int, link: int, after: dict[int, int], ends: set) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(ends)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word``, of exactly one word more than ``state``; a clone if need be."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        clone = self._new(self.length[state] + 1, self.link[old], dict(self.next[old]), set())
        self.link[old] = clone
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._new(self.length[state] + 1, 0, {}, set())
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, ids: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the length of the longest template stretch that ends there, and its state."""
        state = length = 0
        for word in ids:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length, state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, float]]]:
        """Phrase places ``(start, phrase)`` and notice spans ``(start, end, template, cover)`` in a text."""
        get = self.ids.get
        ids = np.array([get(w, 0) for w in words], np.int32)
        near = np.flatnonzero(self.beside[ids[:-1], ids[1:]]) if len(ids) > 1 else ids[:0]
        if not len(near):
            return [], []
        places, chains = [], {}
        done: list[tuple[int, int, int, float]] = []
        for run in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
            start = int(run[0])
            found = list(self.statistics(ids[start : int(run[-1]) + 2].tolist()))
            for i, (length, state) in enumerate(found):
                after = self.long[found[i + 1][1]] if i + 1 < len(found) else {}
                for phrase in self.whole[state]:
                    if len(self.templates[phrase]) <= length:
                        places.append((start + i + 1 - len(self.templates[phrase]), phrase))
                for (template, end), size in self.long[state].items():
                    # A stretch counts where it ends in its own notice, even if another one goes on.
                    if (template, end + 1) not in after and min(size, length) >= LEAST_WORDS:
                        self._chain(chains, done, template, start + i + 1, end, min(size, length, end))
        done += [self._span(t, c) for t, c in chains.items()]
        return sorted(places), sorted(s for s in done if s[3] >= LEAST_COVER)

    def _chain(self, chains: dict, done: list, template: int, at: int, end: int, length: int) -> None:
        """Adds a stretch to the template's open chain ``[start, at, end, covered]``, or opens a new one."""
        held, start = chains.get(template), at - length
        if held and start <= held[0] and length >= held[3]:
            chains[template] = [start, at, end, length]  # the chain was a part of this stretch
        elif held and start - held[1] <= MOST_GAP and 0 < end - held[2] <= length + MOST_GAP:
            chains[template] = [held[0], at, end, held[3] + min(length, end - held[2])]
        elif not held or start - held[1] > MOST_GAP or length > held[3] or start >= held[1] and self._span(template, held)[3] >= LEAST_COVER:
            if held:
                done.append(self._span(template, held))
            chains[template] = [start, at, end, length]

    def _span(self, template: int, chain: list[int]) -> tuple[int, int, int, float]:
        return chain[0], chain[1], template, chain[3] / len(self.templates[template])


SCANNED = (
    "doc_id long, n_words long, places array<struct<start: long, label: string>>, "
    "spans array<struct<start: long, `end`: long, label: string, cover: double>>"
)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """Where phrases and licence notices stand in each document, counted in words from 0.

    ``places`` lists every place of every phrase; ``spans`` the stretches of text that cover
    enough of a notice, few words changed or left out. A null text is empty and has neither. One
    row comes back for each row of ``docs``, repeated ids included; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TemplateAutomaton(phrases, notices)
        labels = automaton.labels
        schema = pa.schema(
            [
                ("doc_id", pa.int64()),
                ("n_words", pa.int64()),
                ("places", pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
                (
                    "spans",
                    pa.list_(
                        pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("cover", pa.float64())])
                    ),
                ),
            ]
        )
        for batch in batches:
            n, places, spans = [], [], []
            for text in batch["text"]:
                words = license_words(text.as_py())
                found, covered = automaton.scan(words)
                n.append(len(words))
                places.append([{"start": s, "label": labels[t]} for s, t in found])
                spans.append([{"start": s, "end": e, "label": labels[t], "cover": c} for s, e, t, c in covered])
            columns = [batch["doc_id"], *(pa.array(x, f.type) for x, f in zip((n, places, spans), list(schema)[1:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(scan, SCANNED)


def license_report(scanned: DataFrame) -> DataFrame:
    """One row for each scanned document: phrase counts and positions, labels, and a score.

    The score is 1 where a phrase stands, else the largest share of a notice that is covered.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, own = F.col("places.label"), F.col("spans.label")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, own)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max("spans.cover"), F.lit(0.0)))).alias("score"),
    )


def run_scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in all ``documents``."""
    return license_report(scan_licenses(read_table(spark, folder, "documents")))
