"""Links between vectors against brute force, with odd vectors and a dense group."""

import numpy as np
import pytest

from strata.llm import vectors
from tests.llm.conftest import groups


@pytest.mark.parametrize("rows, block", [(1000, 3000), (60, 40)])
def test_links_match_brute_force(spark, monkeypatch, rows, block):
    monkeypatch.setattr(vectors, "SHARD_ROWS", rows)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(1)
    far = rng.normal(size=(200, 16))
    near = np.repeat(far[:30], 6, axis=0) + rng.normal(size=(180, 16)) * 0.15
    dense = far[40] + rng.normal(size=(120, 16)) * 0.1
    x = np.concatenate([far, near, dense, np.repeat(far[50:51], 40, axis=0)])
    ids = rng.permutation(len(x)).tolist()
    inf = float("inf")
    odd = [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [None] + [1.0] * 15), (9004, [inf] * 16), (9005, [float("nan")] * 16), (None, far[50].tolist())]
    frame = spark.createDataFrame(list(zip(ids, x.tolist())) + odd, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = unit @ unit.T >= 0.95
    result = vectors.link_vectors(frame).cache()
    got = {r.vec_id: r for r in result.collect()}
    assert result.count() == len(x) + len(odd)
    found = sum(got[i].n_links for i in ids) - 41  # the row without an id has 41 copies
    assert 0.95 * (true.sum() - len(x)) <= found <= true.sum() - len(x)
    assert all(got[i].n_links <= true[k].sum() for k, i in enumerate(ids))
    order = np.argsort(ids)
    want = groups(len(x), lambda a, b: true[order[a], order[b]])
    right = sum(got[int(ids[order[k]])].component_id == ids[order[w]] for k, w in enumerate(want))
    assert right >= 0.95 * len(x)
    for i, _ in odd[:-1]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert got[None].n_links >= 40 and not got[None].kept
    named = frame.filter("vec_id IS NOT NULL")
    assert 0.9 <= vectors.recall(named, vectors.link_vectors(named)) <= 1
    assert vectors.link_vectors(frame.limit(0)).count() == 0
