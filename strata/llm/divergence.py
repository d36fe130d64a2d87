"""How the sources of a language differ in their words.

Tasks pack the terms of their documents into numbers, sort and count them, and send runs of sorted
counts to one bucket for each part of the terms. There the terms that enough documents of a language
use stay, with their counts by source. Every two sources are compared over all of these terms, each
source with its whole language over those that it uses more.

Shares are whole numbers of billionths, and all arithmetic is exact.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.packed_terms import RUNS, TOGETHER, Merger, Run, from_rows, packed, to_rows, unpacked
from strata.llm.rows import stored
from strata.llm.words import slices, split_words, word_bytes
from strata.session import read_table, shuffle_partitions

#: Documents of a language that a term must occur in.
LEAST_DOCS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Parts of one in a share, and what is added to each count for terms not seen.
UNIT, PRIOR = 1_000_000_000, 2

#: Bytes of text that a task packs at once, and documents whose terms share a bucket.
TEXT_BYTES = 16 << 20
DOCS_A_BUCKET = 20_000
#: Shares of terms by sources that a task holds at once.
CELLS = 1 << 20

#: Letters and all other characters than ASCII make terms.
TABLE = word_bytes(string.ascii_letters)

TERMS = "lang_id int, term string, total long, source_ids array<int>, counts array<long>"


def _grouped(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    columns = {"text": text_col, "lang": lang_col, "source": source_col}
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in columns.items()))


def count_terms(texts: DataFrame, labels: dict[tuple[str, str], int], buckets: int) -> DataFrame:
    """Runs of the counts of all terms in ``text``, labelled by ``lang`` and ``source``."""
    held = texts.sparkSession.sparkContext.broadcast(labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = Merger()
        for batch in slices(batches, TEXT_BYTES):
            label = np.array([held.value[x] for x in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())], np.uint32)
            order = np.argsort(label, kind="stable")
            words, first = split_words(batch["text"].take(pa.array(order)), TABLE)
            doc = np.repeat(np.arange(len(order)), np.diff(first))
            for at, terms in packed(words):
                merger.add(Run.counted(terms, label[order][doc[at]], doc[at]))
            if merger.held > TOGETHER // 2:
                yield from to_rows(merger.take(), buckets)
        yield from to_rows(merger.take(), buckets)

    return texts.mapInArrow(count, RUNS)


def common_terms(runs: DataFrame, n_sources: int, least_docs: int = LEAST_DOCS) -> DataFrame:
    """A row of ``TERMS`` for each term of a language in enough documents; labels are ``lang_id * n_sources + source_id``."""

    def kept(run: Run) -> pa.RecordBatch:
        lang = run.labels // n_sources
        start = np.flatnonzero(np.append(True, (run.terms[1:] != run.terms[:-1]).any(axis=1) | (lang[1:] != lang[:-1])))
        size = np.diff(np.append(start, len(lang)))
        enough = np.add.reduceat(run.docs, start) >= least_docs
        rows = np.repeat(enough, size)
        cuts = pa.array(np.append(0, np.cumsum(size[enough])).astype(np.int32))
        source = (run.labels[rows] % n_sources).astype(np.int32)
        total = np.add.reduceat(run.n, start)[enough]
        columns = [pa.array(lang[start][enough].astype(np.int32)), pa.array(unpacked(run.terms[start[enough]]), pa.string()), pa.array(total)]
        columns += [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (source, run.n[rows])]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in TERMS.split(", ")])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, current = Merger(), None
        for batch in batches:
            for row in range(batch.num_rows):
                for bucket, run in from_rows(batch.slice(row, 1)):
                    if bucket != current:
                        yield from map(kept, merger.take())
                        current = bucket
                    merger.add(run)
        yield from map(kept, merger.take())

    return runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, TERMS)


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 and the whole billionths that ``counts + PRIOR`` are of ``total``, by long division in three steps."""
    left, out = counts + PRIOR, np.zeros(np.broadcast(counts, total).shape, np.int64)
    for _ in range(3):
        left = left * 1000
        out = out * 1000 + left // total
        left = left % total
    return out + 1


def compare_sources(terms: DataFrame, totals: dict[int, np.ndarray]) -> DataFrame:
    """``(lang_id, source_id, other_id, value)``: sums over all terms of each two sources' differences.

    ``totals`` has for each language what its sources' counts are divided by.
    """
    held = terms.sparkSession.sparkContext.broadcast(totals)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(t), len(t)), np.int64) for lang, t in held.value.items()}
        seen = set()
        for batch in batches:
            langs = batch["lang_id"].to_numpy()
            for lang in np.unique(langs).tolist():
                seen.add(lang)
                total = held.value[lang]
                own = batch.filter(pa.array(langs == lang))
                rows = max(1, CELLS // len(total))
                for start in range(0, own.num_rows, rows):
                    part = own.slice(start, rows)
                    of = np.repeat(np.arange(part.num_rows), np.diff(part["source_ids"].offsets.to_numpy()))
                    counts = np.zeros((len(total), part.num_rows), np.int64)
                    counts[part["source_ids"].flatten().to_numpy(), of] = part["counts"].flatten().to_numpy()
                    p = shares(counts, total[:, None])
                    for i in range(1, len(p)):
                        sums[lang][i, :i] += ((p[i] - p[:i]) ** 2 // (p[i] + p[:i])).sum(axis=1)
        for lang in seen:
            value = sums[lang] + sums[lang].T
            source, other = np.nonzero(~np.eye(len(value), dtype=bool))
            columns = [np.full(len(source), lang), source, other, value[source, other]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["lang_id", "source_id", "other_id", "value"])

    schema = "lang_id long, source_id long, other_id long, value long"
    return terms.select("lang_id", "source_ids", "counts").mapInArrow(compare, schema).groupBy("lang_id", "source_id", "other_id").agg(F.sum("value").alias("value"))


def _share(n: Column, total: Column) -> Column:
    wide = (n + PRIOR).cast("decimal(20,0)") * F.lit(UNIT)
    return F.call_function("div", wide, total.cast("decimal(20,0)")) + 1


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """For each source of a language, all others by how much they differ, and the terms most its own.

    Rows with ``part`` "pair" have another source as ``item``, those with "term" one of the
    ``top_terms`` terms that the source uses more than its language does. ``value`` is the squared
    difference of two shares over their sum, in billionths; pairs add it up over all terms that
    ``least_docs`` documents of the language use. Ties in ``rank`` follow the item's bytes. A null
    text, language or source is empty. Sources without terms, and languages without common terms,
    have their pairs too. Repeated rows count each; other columns are ignored.

    Tasks hold the list of all sources and a number for each two of a language, like the result.
    """
    texts = _grouped(docs, text_col, lang_col, source_col)
    groups = sorted((r.lang, r.source, r["count"]) for r in texts.groupBy("lang", "source").count().collect())
    sources: dict[str, list[str]] = {}
    for lang, source, _ in groups:
        sources.setdefault(lang, []).append(source)
    langs = list(sources)
    most = max(map(len, sources.values()), default=1)
    labels = {(lang, s): i * most + k for i, lang in enumerate(langs) for k, s in enumerate(sources[lang])}
    buckets = max(shuffle_partitions(docs.sparkSession), sum(n for _, _, n in groups) // DOCS_A_BUCKET + 1)
    terms = stored(common_terms(count_terms(texts, labels, buckets), most, least_docs), "terms")

    sized = {r.lang_id: (r.v, r.n) for r in terms.groupBy("lang_id").agg(F.count("*").alias("v"), F.sum("total").alias("n")).collect()}
    single = terms.select("lang_id", "term", "total", F.explode(F.arrays_zip("source_ids", "counts")).alias("of"))
    single = single.select("lang_id", "term", "total", F.col("of.source_ids").alias("source_id"), F.col("of.counts").alias("n"))
    used = {(r.lang_id, r.source_id): r.n for r in single.groupBy("lang_id", "source_id").agg(F.sum("n").alias("n")).collect()}
    size = lambda i, n: n + PRIOR * sized.get(i, (0, 0))[0]
    totals = {i: np.array([size(i, used.get((i, k), 0)) for k in range(len(sources[lang]))]) for i, lang in enumerate(langs) if i in sized}
    named = docs.sparkSession.createDataFrame(
        [(i, k, lang, s, size(i, used.get((i, k), 0)), size(i, sized.get(i, (0, 0))[1])) for i, lang in enumerate(langs) for k, s in enumerate(sources[lang])],
        "lang_id int, source_id int, lang string, source string, of_source long, of_lang long",
    )

    others = named.select("lang_id", F.col("source_id").alias("other_id"), F.col("source").alias("item"))
    pairs = named.join(others, "lang_id").filter("source_id != other_id").join(compare_sources(terms, totals), ["lang_id", "source_id", "other_id"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    p, q = _share(F.col("n"), F.col("of_source")), _share(F.col("total"), F.col("of_lang"))
    own = single.join(named, ["lang_id", "source_id"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
    own = own.select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(own.select("*", rank).filter(F.col("rank") <= top_terms))


def run_audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all ``documents`` differ."""
    return source_divergence(read_table(spark, folder, "documents"))
