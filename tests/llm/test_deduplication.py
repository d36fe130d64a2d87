"""Exact and near duplicates against brute force, with odd rows."""

import hashlib
import random

import xxhash

from strata.llm import components
from strata.llm.components import connected_components
from strata.llm.exact import EXACT_DUPLICATES_SQL, drop_exact_duplicates, exact_duplicates, run_exact_duplicates
from strata.llm.simhash import drop_near_duplicates, fingerprint, near_fingerprints, simhash_groups
from strata.session import cut_lineage
from tests.conftest import assert_matches_sql
from tests.llm.conftest import groups

ODD = [(1, None), (2, ""), (3, "Ab É"), (4, "aB É"), (5, "ab é"), (6, "x " * 50_000), (7, "X " * 50_000), (7, "x " * 50_000), (None, "ab é")]


def test_exact_groups_match_sql(spark, odd):
    assert_matches_sql(run_exact_duplicates(spark, odd), odd, EXACT_DUPLICATES_SQL, ["documents"])


def test_exact_groups_of_odd_rows(documents):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(ODD)).collect()}
    assert got == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 2, True), (None, 5, 2, False),
        (6, 7, 3, False), (7, 7, 3, True),
    }
    digest = {r.doc_id: r.text_sha256 for r in exact_duplicates(documents(ODD)).collect()}
    assert digest[4] == hashlib.sha256("ab É".encode()).hexdigest()
    assert exact_duplicates(documents([])).count() == 0


def test_kept_documents_keep_their_columns(documents):
    docs = documents(ODD)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 7]


def test_rows_without_an_id_of_their_own_are_decided_one_by_one(documents):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    docs = documents([(None, a), (None, a), (None, b), (5, b), (5, c), (5, c), (3, c), (9, None), (None, "")])
    text = {a: "a", b: "b", c: "c", None: "", "": ""}
    assert sorted((str(r.doc_id), text[r.text]) for r in drop_exact_duplicates(docs).collect()) == [("5", "b"), ("5", "c"), ("9", ""), ("None", "a")]
    assert sorted((str(r.doc_id), text[r.text]) for r in drop_near_duplicates(docs).collect()) == [("3", "c"), ("5", "b"), ("9", ""), ("None", "a")]


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) * (value >> 63)


def test_simhash_groups_match_brute_force(documents):
    words = random.Random(5)
    rows = [(100 + i, t) for i, t in enumerate([None, "", " \t", "one", "one two", "One TWO three", "é É"])]
    for i in range(12):
        text = [f"w{words.randrange(400)}" for _ in range(300)]
        rows.append((i, " ".join(text)))
        for j in range(5):
            changed = text.copy()
            changed[words.randrange(300)] = f"new{j}"
            rows.append((20 * i + 200 + j, " ".join(changed)))
    prints = [slow_fingerprint(t) for _, t in rows]
    assert prints == [fingerprint((t or "").encode()) for _, t in rows]
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    want = groups(len(rows), lambda i, j: bin((prints[order[i]] ^ prints[order[j]]) & (1 << 64) - 1).count("1") <= 3)
    assert len(set(want)) < len(rows) - 5
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(documents(rows)).collect()}
    for place, i in enumerate(order):
        assert got[rows[i][0]] == (f"{prints[i] & (1 << 64) - 1:016x}", rows[order[want[place]]][0])
    assert drop_near_duplicates(documents(rows)).count() == len(set(want))
    assert simhash_groups(documents([])).count() == 0


def test_close_fingerprints_are_all_found_once(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(20)]
    near = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(6))) for b in base for _ in range(12)} | {0, 7, 15}
    signed = sorted(x - (1 << 64) * (x >> 63) for x in near)
    got = [tuple(sorted(r)) for r in near_fingerprints(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()]
    want = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 3]
    assert sorted(got) == sorted(want)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(9)] + [(205, 203), (203, 201), (201, 205), (9, 8)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(9)} | {201: 201, 203: 201, 205: 201}


def test_rounds_have_small_plans(spark, monkeypatch):
    scans = []

    def counted(df):
        scans.append(df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD"))
        return cut_lineage(df)

    monkeypatch.setattr(components, "cut_lineage", counted)
    table = cut_lineage(spark.createDataFrame([(i,) for i in range(40)], "fp long"))
    assert {c for _, c in connected_components(near_fingerprints(table)).collect()} == {0}
    assert len(scans) > 2 and max(scans) <= 4


def test_crowded_halves_are_split(spark):
    # Made-up fingerprints, many of which share one half; some differ in few bits.
    rng = random.Random(3)
    signed = lambda x: x - (1 << 64) * (x >> 63)
    base = rng.getrandbits(32)
    shared = {(base << 32) | rng.getrandbits(32) for _ in range(3000)} | {(rng.getrandbits(32) << 32) | base for _ in range(3000)}
    near = {x ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for x in rng.sample(sorted(shared), 400)}
    values = sorted(shared | near)
    table = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    split, plain = (sorted(tuple(sorted(r)) for r in near_fingerprints(table, n).collect()) for n in (1_000, 1 << 40))
    assert split == plain and len(set(split)) == len(split) > 200
    assert all((a ^ b).bit_count() <= 3 or ((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in split)
