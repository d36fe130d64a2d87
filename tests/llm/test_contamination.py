"""The FM-index and the passages it finds, against plain searches."""

import hashlib
import random
import re

import numpy as np
import pytest

from strata.llm.contamination import contamination_report, find_passages
from strata.llm.fm_index import FmIndex


def test_index_finds_every_place():
    rng = np.random.default_rng(3)
    for n_codes, size in ((1, 1), (1, 40), (2, 300), (5, 2000), (70, 2000)):
        codes = np.append(rng.integers(0, n_codes + 1, size), 0).astype(np.int32)
        codes[size // 3 : size // 2] = codes[: size // 2 - size // 3]  # a long repeat
        index = FmIndex(codes, n_codes)
        phrases = rng.integers(1, n_codes + 1, (50, 4))
        lengths = rng.integers(1, 5, 50)
        low, high = index.search(phrases, lengths)
        for phrase, length, a, b in zip(phrases, lengths, low, high):
            want = [i for i in range(len(codes) - length + 1) if (codes[i : i + length] == phrase[4 - length :]).all()]
            assert sorted(index.locate(np.arange(a, b))) == want


def slow_report(docs, items, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            test = words(item)
            n = min(window, len(test))
            for i in range(len(test) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == test[i : i + n]:
                        hit |= set(range(at, at + n))
                        found.add("" if item_id is None else str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("item_bytes", [1 << 25, 400])
def test_passages_match_plain_search(spark, documents, item_bytes):
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choice(["Red", "fox", "é", "9", "ÄB", "sun-set", "of"]) for _ in range(n))
    items = [(i, say(rng.choice([3, 9, 10, 14, 30]))) for i in range(25)]
    items += [(25, items[4][1]), (4, "one more text of the same id"), (None, "odd one out"), (90, None), (91, " .,"), (92, "Sole")]
    docs = [(i, say(rng.randrange(60))) for i in range(40)]
    docs += [(50, items[3][1]), (50, items[3][1]), (51, items[4][1] + items[5][1]), (52, None), (53, ""), (None, "An odd, one OUT! sole")]
    docs += [(54, say(20_000) + " " + items[4][1]), (55, items[4][1][:-1])]
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = contamination_report(find_passages(documents(docs), tests, item_bytes=item_bytes)).collect()
    assert sorted(map(tuple, got), key=str) == slow_report(docs, items)


def test_no_rows(spark, documents):
    tests = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(documents([]), tests).count() == 0
    assert [tuple(r) for r in find_passages(documents([(1, "a b")]), tests).collect()] == [(1, 2, [], [])]
