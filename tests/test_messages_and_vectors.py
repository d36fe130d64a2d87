"""Trigger-message decoding, embedding statistics and the cars ingestion, against brute force."""

import base64
import binascii
import json
import math

import numpy as np
import pandas as pd
import pytest

from strata.plans import embeddings as emb
from tests.conftest import assert_matches_sql


def decode_one(data, attributes):
    if data is None:
        payload = {}
    else:
        try:
            raw = base64.b64decode(data, validate=True)
            payload = json.loads(raw.decode("utf-8"))
        except (binascii.Error, ValueError):
            return None, None, None, "invalid message"
        if not isinstance(payload, dict):
            return None, None, None, "invalid message"
    merged = {k: v for k, v in payload.items() if v is not None}
    merged.update(attributes or {})
    table = merged.get("table_name")
    env = merged.get("environment", "dev")
    level = merged.get("level", "bronze")
    error = "missing table_name" if table in (None, "") else None
    return (None if table is None else str(table)), str(env), str(level), error


@pytest.mark.parametrize("which", ["small", "odd"])
def test_vector_stats_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(emb.run_embedding_vector_stats(spark, folder), folder, emb.EMBEDDING_VECTOR_STATS_SQL, ["embeddings"])


def test_matrix_reduce_matches_numpy(spark, odd):
    table = pd.read_parquet(f"{odd}/embeddings.parquet")
    want = {}
    for rec in table.to_dict("records"):
        v = rec["embedding"]
        if v is None or len(v) != 64:
            continue
        x = np.asarray(v, dtype=np.float64) * 100
        m = (np.sign(x) * np.floor(np.abs(x) + 0.5)).astype(int).reshape(8, 8)
        cmax = m.max(axis=0)
        scaled = [[(m[i, j] / cmax[j]) if cmax[j] != 0 else None for j in range(8)] for i in range(8)]
        want[rec["vec_id"]] = (list(cmax), list(m.mean(axis=1)), list(np.diag(m)), scaled)
    got = emb.run_embedding_matrix_reduce(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        cmax, rmean, diag, scaled = want[r.vec_id]
        assert r.col_max == cmax and r.diagonal == diag
        assert all(math.isclose(a, b) for a, b in zip(r.row_mean, rmean))
        for got_row, want_row in zip(r.col_scaled, scaled):
            assert all((a is None and b is None) or math.isclose(a, b) for a, b in zip(got_row, want_row))
