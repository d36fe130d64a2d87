"""Term counts and differences of sources against dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import packed_terms
from strata.llm.divergence import shares, source_divergence
from strata.llm.packed_terms import Merger, Run, packed, unpacked

SCHEMA = "doc_id long, text string, lang string, source string, value long, rank string"


def slow_divergence(rows, least_docs):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    found = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))) for _, text, lang, source in rows]
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, terms in found:
        sources[lang].add(source)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang, own in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = sum((counts[lang, s] for s in own), Counter())

        def share(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p, q = {s: share(counts[lang, s]) for s in own}, share(whole)
        differ = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = [(-sum(differ(p[s][t], p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(-differ(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("together", [2_000_000, 50])
def test_divergence_matches_dictionaries(spark, monkeypatch, together):
    monkeypatch.setattr(packed_terms, "TOGETHER", together)
    rng = random.Random(7)
    words = ["A", "tree", "ÄÖ", "é", "eightchr", "ninechars", "sixteencharacter", "seventeencharacte", "x" * 40, "ß" * 90, "of", "o'clock", "r2d2"]
    text = lambda: " ".join(words[int(rng.triangular(0, len(words), 0))] + rng.choice(["", "", ",", "q"]) for _ in range(rng.randrange(40)))
    rows = [(i, text(), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", "é", None])) for i in range(150)]
    rows += [(1, rows[1][1], "en", "a")] * 3 + [(500, None, "en", "silent"), (501, "tree " * 9, "fr", "a"), (502, "", "fr", "b"), (503, "tree " * 30_000, "de", "a")]
    table = spark.createDataFrame([(*r, 5, "x") for r in rows], SCHEMA)
    got = source_divergence(table, least_docs=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == slow_divergence(rows, 4)


def test_packed_terms_round_trip_in_order():
    rng = random.Random(1)
    words = ["".join(rng.choice("abé\U0001f600z") for _ in range(rng.choice([1, 2, 5, 8, 9, 30]))) for _ in range(500)]
    merger = Merger()
    for part in (words[:200], words[200:]):
        for at, terms in packed(pa.array(part)):
            assert unpacked(terms) == [part[i] for i in at]
            merger.add(Run.counted(terms, np.zeros(len(at), np.uint32), at))
    for run in merger.take():
        texts = unpacked(run.terms)
        assert texts == sorted(set(texts), key=str.encode)
        assert run.n.tolist() == [words.count(t) for t in texts] == run.docs.tolist()


def test_shares_are_exact():
    n, total = np.array([0, 5, 10**12]), np.array([7, 7 * 10**14, 10**12 + 3])
    assert shares(n, total).tolist() == [1 + 10**9 * (int(a) + 2) // int(b) for a, b in zip(n, total)]


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
