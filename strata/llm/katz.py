"""Language-model scores of documents by Katz backoff.

Words and pairs of words are counted over all training documents. Good-Turing discounts take some
weight from rare counts; what a word's known successors leave over goes to all other words in
proportion to their own frequency, by a factor that makes each history's probabilities sum to one.
The probability of a token is that of the pair if the model has it, else the history's factor times
the word's own.

Nearly as many pairs are different as there are tokens, so pairs travel once, as packed runs: each task
sends the pairs of its documents, with the documents' places, to buckets of histories. A bucket counts its
pairs and says for each document how many of its pairs were seen how often. As sums of logarithms these
parts add up, and discounts and backoff factors, which rest on the counts of all buckets, are put in last.
The histories that are most used are split over all buckets.

All uses of one pair meet in one bucket, so a pair that makes up a large share of a corpus sets how much
memory a task needs.

Words are known by a 64-bit hash, and as the second of a pair by 40 bits of it; words that share these are
one word there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.rows import stored
from strata.llm.words import slices
from strata.session import read_table, shuffle_partitions

#: One document in this many is held out of training, by the checksum of its id.
FOLDS, HELD_OUT = 5, 1
#: Counts up to this are discounted.
DISCOUNTED = 5
#: Words that every task holds, at most; the others are joined with the model's tables.
FREQUENT = 500_000
#: Bytes of text whose pairs a task holds at once, and pairs in a bucket, about. A history with more than a
#: quarter of them is split.
TEXT_BYTES = 8 << 20
BUCKET_PAIRS = 1_000_000
#: Documents in a part, at most, so that a place and a mark for held-out ones fit in 16 bits.
PART_DOCS = 1 << 15

#: Marks that no word can equal, for they hold a space.
START, END = (xxh64_intdigest(x) for x in (b" start", b" end"))
#: Bits that a word loses as the second of a pair.
LOST = 24

#: What tasks send to buckets: facts about documents, uses of words that tasks don't hold, and pairs.
SENT = "kind int, part long, bucket int, a binary, b binary, c binary"
#: What buckets find. For a document of a part: facts; a word's key; numbers of pairs seen once, twice, and so
#: on, and a sum of logarithms; a history whose factor it needs; a word whose probability it needs. For a
#: history: the pairs seen once, twice, and so on; a word that follows it.
FACT, RARE, SCORE, BACKOFF, ASKED, HISTORY, FOLLOWED = range(7)
FOUND = "kind int, part long, doc int, key long, " + ", ".join(f"x{i} double" for i in range(8))
PAIRS = -1
_FACTS = np.dtype([("id", "i8"), ("held", "i8"), ("tokens", "i8"), ("known", "i8"), ("base", "f8")])
#: Stands for a null id between tasks.
_NO_ID = -(2**63)


def tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, ``START`` before and ``END`` after each text's, and where each text begins."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = words.flatten().dictionary_encode()
    hashes = np.array([xxh64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    code = coded.indices.to_numpy()
    real = np.append(pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False), True)[code]
    ends = np.append(0, np.cumsum(real))[words.offsets.to_numpy() - words.offsets[0].as_py()]
    first = ends + 2 * np.arange(len(ends))
    out = np.empty(first[-1], np.uint64)
    inside = np.ones(len(out), bool)
    inside[first[:-1]] = inside[first[1:] - 1] = False
    out[first[:-1]], out[first[1:] - 1] = START, END
    out[inside] = hashes[code[real]]
    return out, first


def discounts(n: list[int]) -> list[float]:
    """Factors for counts 1 to ``DISCOUNTED``, from the numbers of entries with each count up to one more.

    Where a number is too small for Good and Turing's estimate, half an occurrence is taken off.
    """
    common = (DISCOUNTED + 1) * n[DISCOUNTED] / max(n[0], 1)
    out = []
    for r in range(1, DISCOUNTED + 1):
        own = (r + 1) * n[r] / (r * n[r - 1]) if n[r - 1] else 0
        factor = (own - common) / (1 - common) if common < 1 else 0
        out.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return out


def _discounted(n: Column, factors: list[float]) -> Column:
    """The count ``n`` times its factor."""
    return n * F.element_at(F.array(*map(F.lit, [*factors, 1.0])), F.least(n, F.lit(DISCOUNTED + 1)).cast("int"))


def _signed(x: int) -> int:
    return x - (1 << 64) * (x >> 63)


@dataclass
class Table:
    """Numbers by key, for lookups of many keys at once; keys ascend."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Table:
        """The two columns of ``rows``, which must be few."""
        keys, values = (c.to_numpy() for c in rows.toArrow().columns)
        keys = keys.view(np.uint64)
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def find(self, keys: np.ndarray, missing: float) -> tuple[np.ndarray, np.ndarray]:
        """Each key's number, or ``missing``, and whether it is there."""
        if not len(self.keys):
            return np.full(len(keys), missing), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        there = self.keys[at] == keys
        return np.where(there, self.values[at], missing), there


def most_used(rows: DataFrame, n: str, most: int) -> Column:
    """Whether a row is among the ``most`` most used, or a few less, by its count ``n``."""
    level = F.floor(F.log2(n) * 8)
    total, least = 0, 1 << 20
    for row in sorted(rows.groupBy(level.alias("level")).count().collect(), key=lambda r: -r.level):
        total += row["count"]
        if total > most:
            break
        least = row.level
    return level >= least


class Words:
    """Counts of all training words: ``counts`` (``key``, ``n``) and ``codes`` (``key``, ``p``), by the bits
    that a word has as the second of a pair, with its probability."""

    def __init__(self, texts: DataFrame):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 2 * TEXT_BYTES):
                found, _ = tokens(batch["text"])
                keys, n = np.unique(found[found != START], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        counted = texts.filter("NOT held_out").select("text").mapInArrow(count, "key long, n long")
        self.counts = stored(counted.groupBy("key").agg(F.sum("n").alias("n")), "words")
        of = [F.count_if(F.col("n") == r) for r in range(1, DISCOUNTED + 2)]
        ends = F.max(F.when(F.col("key") == _signed(END), F.col("n")))
        *with_count, total, words, texts_ = self.counts.agg(*of, F.sum("n"), F.count("*"), ends).first()
        self.total, self.words, self.texts = total or 0, words, texts_ or 0
        factors = discounts(with_count)
        left = sum((1 - d) * r * n for r, (d, n) in enumerate(zip(factors, with_count), 1))
        self.unseen = float(np.log10((left + 1) / (self.total + 1)))
        own = _discounted(F.col("n"), factors) / (self.total + 1)
        code = F.shiftrightunsigned("key", LOST)
        codes = self.counts.groupBy(code.alias("key")).agg(F.sum(own).alias("p"), F.sum("n").alias("n"))
        codes = codes.withColumn("held", most_used(codes, "n", FREQUENT))
        self.rare_codes = codes.filter("NOT held").select("key", "p")
        self.code_table = Table.of(codes.filter("held").select("key", "p"))
        self.table = Table.of(self.counts.filter(most_used(self.counts, "n", FREQUENT)))

    def base(self, n):
        """log10 of the smoothed relative frequency of words with the counts ``n``."""
        return (F if isinstance(n, Column) else np).log10((n + 0.5) / (self.total + 0.5 * (self.words + 1)))


def _bucket(history: np.ndarray, code: np.ndarray, split: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each pair; those of a split history are dealt out by their second word."""
    mixed = np.where(split, history ^ (code * np.uint64(0x9E3779B97F4A7C15)), history)
    return ((mixed >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)


def _send(texts: DataFrame, words: Words, split: Table, buckets: int) -> DataFrame:
    """Rows of ``SENT`` for all documents."""
    held = texts.sparkSession.sparkContext.broadcast((words.table, split))
    smoothing = words.total + 0.5 * (words.words + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table, divided = held.value
        part = TaskContext.get().partitionId() << 32
        for whole in slices(batches, TEXT_BYTES):
            for start in range(0, whole.num_rows, PART_DOCS):
                batch = whole.slice(start, PART_DOCS)
                found, first = tokens(batch["text"])
                docs = len(first) - 1
                owner = np.repeat(np.arange(docs), np.diff(first))
                real = found != START
                keys, of = found[real], owner[real]
                different, code = np.unique(keys, return_inverse=True)
                n, there = table.find(different, 0.0)
                facts = np.zeros(docs, _FACTS)
                facts["id"], facts["held"] = batch["doc_id"].fill_null(_NO_ID).to_numpy(), batch["held_out"].to_numpy(zero_copy_only=False)
                facts["tokens"] = np.bincount(of, minlength=docs)
                facts["known"] = np.bincount(of, there[code], docs)
                facts["base"] = np.bincount(of, np.where(there, np.log10((n + 0.5) / smoothing), 0.0)[code], docs)
                rare = ~there[code]
                rows = [(FACT, part % buckets, facts, b"", b""), (RARE, part % buckets, keys[rare], of[rare].astype(np.uint16), b"")]

                ends = np.flatnonzero(real)
                history, second = found[ends - 1], found[ends] >> np.uint64(LOST)
                mark = (2 * of + facts["held"][of]).astype(np.uint16)
                bucket = _bucket(history, second, divided.find(history, 0.0)[1], buckets)
                # Sorted histories repeat, so they take little room once compressed.
                order = np.lexsort((history, bucket))
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for to in np.flatnonzero(np.diff(cuts)):
                    at = order[cuts[to] : cuts[to + 1]]
                    rows.append((PAIRS, int(to), history[at], second[at].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].T.copy(), mark[at]))
                kinds, to, *data = zip(*rows)
                columns = [pa.array(kinds, pa.int32()), pa.array([part] * len(rows), pa.int64()), pa.array(to, pa.int32())]
                columns += [pa.array([x if isinstance(x, bytes) else x.tobytes() for x in c], pa.binary()) for c in data]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SENT.split(", ")])
                part += 1

    return texts.mapInArrow(send, SENT)


def _found(kind: int, part=0, doc=0, key=0, x=()) -> pa.RecordBatch:
    """Rows of ``FOUND``; single numbers hold for all."""
    size = next(len(c) for c in (*x, part, doc, key) if isinstance(c, np.ndarray))
    whole = lambda c, kind: pa.array(np.broadcast_to(np.asarray(c), size).astype(kind))
    signed = np.asarray(key, np.uint64).view(np.int64) if isinstance(key, np.ndarray) and key.dtype == np.uint64 else key
    columns = [whole(kind, np.int32), whole(part, np.int64), whole(doc, np.int32), whole(signed, np.int64)]
    columns += [whole(x[i] if i < len(x) else 0, np.float64) for i in range(8)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in FOUND.split(", ")])


class Scores:
    """Adds up what several buckets say about the same documents, before it leaves the task."""

    #: Documents held at once, at most.
    MOST = 500_000

    def __init__(self):
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, part: np.ndarray, doc: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
        """``x`` has a row for each document; gives rows only when too many are held."""
        self.held.append((part, doc, x))
        if sum(len(p) for p, _, _ in self.held) > self.MOST:
            part, doc, x = map(np.concatenate, zip(*self.held))
            order = np.lexsort((doc, part))
            part, doc = part[order], doc[order]
            new = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])))
            self.held = [(part[new], doc[new], np.add.reduceat(x[order], new))]
            if len(new) > self.MOST // 2:
                yield from self.take()

    def take(self) -> Iterator[pa.RecordBatch]:
        held, self.held = self.held, []
        for part, doc, x in held:
            yield _found(SCORE, part, doc, x=list(x.T))


def _count_bucket(
    parts: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]], codes: Table, split: Table, scores: Scores
) -> Iterator[pa.RecordBatch]:
    """Counts the pairs of a bucket and says what they mean for its documents and histories."""
    number, *columns = zip(*parts)
    history, second, mark = map(np.concatenate, columns)
    source = np.repeat(np.arange(len(parts)), [len(c) for c in columns[0]])
    order = np.argsort(history, kind="stable")
    history = history[order]
    begin = np.flatnonzero(np.append(True, history[1:] != history[:-1]))
    histories = history[begin]
    of = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(history))))
    pair = (of.astype(np.uint64) << np.uint64(64 - LOST)) | second[order]
    by = np.argsort(pair, kind="stable")
    pair, order = pair[by], order[by]
    mark, source = mark[order], source[order]
    trained = (mark & 1 == 0).astype(np.int64)

    # How often each pair and each history was seen in training.
    start = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    counts = np.add.reduceat(trained, start)
    of = (pair >> np.uint64(64 - LOST)).astype(np.int64)
    uses = np.add.reduceat(trained, begin)
    all_uses, divided = split.find(histories, 0.0)
    uses = np.where(divided, all_uses, uses)

    seen = counts > 0
    by_history, n = of[start][seen], counts[seen]
    code = pair[start][seen] & np.uint64((1 << 64 - LOST) - 1)
    p, there = codes.find(code, 0.0)
    few = n <= DISCOUNTED + 1
    table = np.bincount(by_history[few] * 6 + n[few] - 1, minlength=6 * len(histories)).reshape(-1, 6)
    more = np.bincount(by_history, np.where(n > DISCOUNTED, n, 0), len(histories))
    covered = np.bincount(by_history, p, len(histories))
    known = np.bincount(by_history, minlength=len(histories)) > 0
    yield _found(HISTORY, key=histories[known], x=[*table[known].T, more[known], covered[known]])
    yield _found(FOLLOWED, part=histories[by_history[~there]].view(np.int64), key=code[~there])

    n = np.repeat(counts, np.diff(np.append(start, len(pair))))
    unknown = n == 0
    doc = mark.astype(np.int64) >> 1
    owners, owner = np.unique(source * PART_DOCS + doc, return_inverse=True)
    amount = np.log10(np.where(n > DISCOUNTED, n, 1)) - np.where(unknown, 0, np.log10(uses + 1.0)[of])
    code = pair[unknown] & np.uint64((1 << 64 - LOST) - 1)
    p, there = codes.find(code, 1.0)
    amount[unknown] = np.log10(p)
    few = ~unknown & (n <= DISCOUNTED)
    table = np.bincount(owner[few] * DISCOUNTED + n[few] - 1, minlength=DISCOUNTED * len(owners)).reshape(-1, DISCOUNTED)
    parts_ = np.array(number)
    table = np.column_stack([table, np.bincount(owner, amount, len(owners))])
    yield from scores.add(parts_[owners // PART_DOCS], owners % PART_DOCS, table)
    part, doc = parts_[source[unknown]], doc[unknown]
    yield _found(BACKOFF, part, doc, histories[of[unknown]])
    yield _found(ASKED, part[~there], doc[~there], code[~there])


def _count(sent: DataFrame, codes: Table, split: Table, buckets: int) -> DataFrame:
    """Rows of ``FOUND`` from those of ``SENT``, bucket by bucket."""
    held = sent.sparkSession.sparkContext.broadcast((codes, split))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, scores = None, [], Scores()
        for batch in batches:
            for row in range(batch.num_rows):
                kind, part, bucket, a, b, c = (x[row].as_py() for x in batch.columns)
                if bucket != current:
                    if parts:
                        yield from _count_bucket(parts, *held.value, scores)
                    current, parts = bucket, []
                if kind == FACT:
                    facts = np.frombuffer(a, _FACTS)
                    yield _found(FACT, part, np.arange(len(facts)), facts["id"], [facts[c] for c in ("held", "tokens", "known", "base")])
                elif kind == RARE:
                    yield _found(RARE, part, np.frombuffer(b, np.uint16), np.frombuffer(a, np.uint64))
                else:
                    second = np.zeros((len(b) // 5, 8), np.uint8)
                    second[:, :5] = np.frombuffer(b, np.uint8).reshape(5, -1).T
                    parts.append((part, np.frombuffer(a, np.uint64), second.view("<u8").ravel(), np.frombuffer(c, np.uint16)))
        if parts:
            yield from _count_bucket(parts, *held.value, scores)
        yield from scores.take()

    # A fixed number of partitions, since joined ones would hand their runs to a task all at once.
    return sent.repartition(buckets // 2 + 1, "bucket").sortWithinPartitions("bucket").mapInArrow(count, FOUND)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document with its log10 probability under a model of the others.

    A text's tokens are its words, A-Z lower-cased, and one end. Held-out documents aren't trained
    on. A null or empty text is an end alone. Rows that repeat an id are scored each. ``n_known``
    counts the tokens seen in training and ``train_tokens`` all that were; ``base_score`` is the
    sum of the logarithms of the words' smoothed relative frequencies.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    and ``score``.
    """
    fold = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % FOLDS
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), (fold == HELD_OUT).alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = Words(texts)
    buckets = max(shuffle_partitions(docs.sparkSession), words.total // BUCKET_PAIRS + 1)
    often = words.table.values > BUCKET_PAIRS // 4
    split = Table(np.append(words.table.keys[often], np.uint64(START)), np.append(words.table.values[often], words.texts))
    order = np.argsort(split.keys)
    split = Table(split.keys[order], split.values[order])
    found = stored(_count(_send(texts, words, split, buckets), words.code_table, split, buckets), "pairs", by="kind")
    of = lambda kind: found.filter(F.col("kind") == kind)

    with_count = of(HISTORY).agg(*(F.coalesce(F.sum(f"x{i}"), F.lit(0.0)) for i in range(DISCOUNTED + 1))).first()
    kept = [d * r for r, d in enumerate(discounts(list(with_count)), 1)]
    followed = of(FOLLOWED).join(words.rare_codes, "key").select(F.col("part").alias("key"), *(F.lit(0.0).alias(f"x{i}") for i in range(7)), F.col("p").alias("x7"))
    sums = of(HISTORY).select("key", *(f"x{i}" for i in range(8))).union(followed).groupBy("key").agg(*(F.sum(f"x{i}").alias(f"x{i}") for i in range(8)))
    uses = sum((F.col(f"x{i}") * (i + 1) for i in range(DISCOUNTED)), F.col("x6"))
    weight = sum((F.col(f"x{i}") * k for i, k in enumerate(kept)), F.col("x6"))
    factor = F.log10((1 - weight / (uses + 1)) / (1 - F.col("x7")))
    histories = stored(sums.select("key", uses.alias("n"), factor.alias("factor")), "histories")

    zero = F.lit(0.0)

    def added(rows: DataFrame, **columns: Column) -> DataFrame:
        names = ("doc_id", "held", "tokens", "known", "base", "score")
        return rows.select("part", "doc", *(columns.get(c, F.lit(None) if c in names[:2] else zero).cast("double" if c != "doc_id" else "long").alias(c) for c in names))

    # The most used histories meet their factor where their uses lie, so none of them fills a task.
    common = most_used(histories, "n", FREQUENT)
    backoff = of(BACKOFF).select("part", "doc", "key").join(F.broadcast(histories.filter(common).select("key", "factor")), "key", "left")
    others = backoff.filter("factor IS NULL").drop("factor").join(histories.filter(~common).select("key", "factor"), "key")
    n = F.coalesce("n", F.lit(0))
    by_count = sum((F.col(f"x{i}") * float(np.log10(k)) for i, k in enumerate(kept)), F.col("x5"))
    parts = [
        added(of(FACT), doc_id=F.col("key"), held=F.col("x0"), tokens=F.col("x1"), known=F.col("x2"), base=F.col("x3")),
        added(of(RARE).join(words.counts, "key", "left"), known=F.when(n > 0, 1.0).otherwise(0.0), base=words.base(n)),
        added(of(SCORE), score=by_count),
        added(backoff.filter("factor IS NOT NULL"), score=F.col("factor")),
        added(others, score=F.col("factor")),
        added(of(ASKED).join(words.rare_codes, "key", "left"), score=F.coalesce(F.log10("p"), F.lit(words.unseen))),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.union(part)
    sums = [F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")]
    return together.groupBy("part", "doc").agg(F.max("doc_id").alias("id"), F.max("held").alias("held"), *sums).select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"),
        (F.col("held") > 0).alias("held_out"),
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return score_documents(read_table(spark, folder, "documents"))
