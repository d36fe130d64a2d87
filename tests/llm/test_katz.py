"""Scores against a recursive evaluation of the same model, and sums over all words."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from strata.llm import katz


def slow_scores(rows):
    """Base and model scores by dictionaries and recursion."""
    texts = [(t or "").encode().lower().split() + [None] for _, t in rows]
    learn = [t for (i, _), t in zip(rows, texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    words = Counter(w for t in learn for w in t)
    pairs = Counter(p for t in learn for p in zip([0, *t], t))
    n, v = words.total(), len(words)
    cuts = [katz.discounts([sum(c == r for c in x.values()) for r in range(1, 7)]) + [1.0] for x in (words, pairs)]
    own = {w: c * cuts[0][min(c, 6) - 1] / (n + 1) for w, c in words.items()}
    after = defaultdict(dict)
    for (h, w), c in pairs.items():
        after[h][w] = c * cuts[1][min(c, 6) - 1] / ((len(learn) if h == 0 else words[h]) + 1)
    unknown = 1 - sum(own.values())

    def p(h, w):
        if w in after[h]:
            return after[h][w]
        left = (1 - sum(after[h].values())) / (1 - sum(own[x] for x in after[h]))
        return left * own.get(w, unknown)

    for h in [0, *list(words)[:20]]:
        assert sum(p(h, w) for w in [*words, "never seen"]) == pytest.approx(1)
    return [
        (len(t), sum(w in words for w in t), n, sum(math.log10((words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t), sum(math.log10(p(*x)) for x in zip([0, *t], t)))
        for t in texts
    ]


@pytest.mark.parametrize("held, pairs", [(1_000_000, 1_000_000), (5, 400), (0, 400)])
def test_scores_match_recursion(documents, monkeypatch, held, pairs):
    monkeypatch.setattr(katz, "FREQUENT", held)
    monkeypatch.setattr(katz, "BUCKET_PAIRS", pairs)
    monkeypatch.setattr(katz.Scores, "MOST", pairs)
    rng = random.Random(6)
    rows = [(i, " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(60)))) for i in range(150)]
    rows += [(500, None), (501, " \t"), (502, "é É new " * 30), (503, "w1 " * 5000)]
    got = {r.doc_id: r for r in katz.score_documents(documents(rows)).collect()}
    for (i, _), (n, known, total, base, score) in zip(rows, slow_scores(rows)):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (zlib.crc32(str(i).encode()) % 5 == 1, n, known, total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score, rel=1e-5)


def test_no_documents(documents):
    assert katz.score_documents(documents([])).count() == 0
    assert katz.score_documents(documents([(None, "a b"), (None, None)])).count() == 2
