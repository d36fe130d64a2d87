"""The toxicity classifier on made-up texts: held-out accuracy, odd rows, and neutral mentions of groups."""

import random

import numpy as np
import pytest

from strata.llm import toxicity

PLAIN = [f"{a}{b}" for a in ("river", "stone", "paper", "lamp") for b in ("side", "work", "light", "house", "field")]
HARSH = ["vileword", "meanword", "harshword"]


def made_up(n, seed=1):
    """Texts of which a third hold a harsh word; those mostly name one group, as in biased samples."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        words = rng.choices(PLAIN, k=12) + ([rng.choice(HARSH)] if toxic else [])
        if rng.random() < (0.7 if toxic else 0.05):
            words.append("women")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture
def labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_held_out_documents_and_odd_rows(documents, labels):
    rows = made_up(600)
    odd = [(1000, None), (1001, ""), (1002, "vileword " * 30_000), (1002, PLAIN[0]), (None, "meanword"), (1003, "VILEWORD!")]
    marks = [(i, 1, toxic) for i, _, toxic in rows] + [(0, 1, 1), (2000, None, None), (None, 1, 1), (1000, 1, 0)]
    got = toxicity.score_toxicity(documents([(i, t) for i, t, _ in rows] + odd), labels(marks)).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    truth = {i: toxic for i, _, toxic in rows}
    held = [(r.predicted, truth[r.doc_id]) for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 60 and sum(a == b for a, b in held) / len(held) > 0.97
    score = {}
    for r in got:
        score.setdefault(r.doc_id, []).append(r.score)
    assert score[1000] == score[1001] and score[1000][0] < 0.5 and sorted(s > 0.5 for s in score[1002]) == [False, True] and score[1003][0] > 0.5
    assert toxicity.score_toxicity(documents([]), labels([])).count() == 0
    assert [r.score for r in toxicity.score_toxicity(documents([(1, "a")]), labels([])).collect()] == pytest.approx([0.0])


def test_swap_penalty_spares_neutral_mentions():
    # Toxic texts name one group and other texts another, so the group is a clue beside the harsh words.
    rng = random.Random(2)
    rows = [(set(rng.choices(PLAIN, k=12)) | ({"women", f"vile{rng.randrange(300)}"} if i % 3 == 0 else {"men"}), i % 3 == 0) for i in range(900)]
    words = [{w.encode() for w in x} for x, _ in rows]
    names = sorted(set().union(*map(toxicity.features, words)) | toxicity.features(set(toxicity._OTHER)))
    place = {f: i for i, f in enumerate(names)}
    ids = lambda found: None if found is None else [place[f] for f in toxicity.features(found)]
    own, other = ([ids(f(w)) for w in words] for f in (set, toxicity.swapped))
    neutral = [{w.encode() for w in [*PLAIN[i : i + 4], "women"]} for i in range(12)]

    def false_positives(penalty):
        weights, intercept = toxicity.fit(own, other, np.array([t for _, t in rows], float), len(names), penalty)
        return sum(weights[ids(x)].sum() + intercept >= 0 for x in neutral)

    assert false_positives(0.0) == len(neutral) and false_positives(toxicity.SWAP_PENALTY) == 0
