"""Mixes meet their budgets; packed pieces give back every document."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.mixing import mix_sources, mixed_documents, source_targets
from strata.llm.packing import pack_documents, packed

VOCABULARY = "word_bpe_49k.json"


def test_targets_share_what_limited_sources_leave(spark):
    rows = [("a", 10), ("b", 1000), ("c", 700), (None, 400), ("é", 90)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    weights, target = dict(zip(["a", "b", "c", "é", None], [3, 1, 2, 3, 1])), {}
    left, total = dict(rows), 1.5 * sum(n for _, n in rows)
    while True:  # the definition, step by step
        room = total - sum(target.values())
        share = {s: room * weights[s] / sum(weights[x] for x in left) for s in left}
        over = [s for s in left if share[s] > 2 * left[s]]
        if not over:
            break
        target |= {s: 2 * left.pop(s) for s in over}
    assert got == pytest.approx(target | share)


def test_mix_takes_each_budget_to_the_word(documents):
    rows = [(i, "w " * (i % 40), "ab"[i % 7 == 0]) for i in range(400)] + [(900, None, None), (901, "one two", None), (902, "", "b")]
    docs = documents(rows)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix_sources(docs.repartition(5)).collect())
    source = {r[0]: r[2] for r in rows}
    for name in ("a", "b", None):
        own = [r for r in got if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    times = Counter((r.doc_id, r.text) for r in mixed.collect())
    text = {r[0]: r[1] for r in rows}
    # Documents stay whole: the one at the cut is taken if at least half of it is.
    assert times == Counter({(r.doc_id, text[r.doc_id]): n for r in got if (n := int(r.taken / r.size + 0.5) if r.size else 1)})
    unnamed = mixed_documents(documents([(None, "a " * 10, "a"), (None, "b " * 500, "a"), (None, None, "a"), (4, "c " * 90, "a")])).collect()
    assert {(r.text or "")[:1] for r in unnamed} == {"a", "b", "c", ""}
    assert mix_sources(documents([])).count() == 0 and mixed_documents(documents([])).count() == 0


def test_packed_pieces_give_back_every_document(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = ["", None, "It's a DON'T. x.. A.B c, É. İstanbul Straße 12. ²", "<|endoftext|> a <|ENDOFTEXT|>", "a\x1fb e\u0301 \u3000d", "!!"]
    texts += [" ".join(f"wor{'dle'[i % 3]}s{j * i}." for j in range(50 * i)) for i in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "repeated id")]
    pieces = pack_documents(documents(rows), path).collect()
    tokenizer = Tokenizer.from_file(path)
    want = {}
    for i, t in rows:
        want.setdefault(i, []).append([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
    for i in want:
        if len(want[i]) == 1:
            own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
            assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == want[i][0]
            assert {p.doc_tokens for p in own} == {len(want[i][0])}
    assert sum(p.length for p in pieces) == sum(len(x) for w in want.values() for x in w)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(documents([]), path).count() == 0


def test_windows_are_added_until_all_fit():
    sizes = [1200] * 5 + [100] * 3
    windows = packed(sizes, 2048)
    assert sorted(i for w in windows for i in w) == list(range(8)) and len(windows) == 5
