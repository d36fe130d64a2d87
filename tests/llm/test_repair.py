"""Repairs against a search over all edits."""

import hashlib
import heapq
import random
import re
from itertools import groupby

from strata.llm.repair import Parse, repair_report

SPACE = " \t\n\v\f\r"


def faults(rows):
    """The first fault of each ``(turn, role, text)``."""
    seen, out = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return out


def slow_repair(rows):
    """The least (cost, audit) by a search from the cheapest edits on, and the repaired turns."""
    found = faults(rows)
    legal = re.compile("(s?(ua)*u?)?")
    queue = [(0, "", 0, ())]
    done = set()
    while True:
        cost, audit, i, out = heapq.heappop(queue)
        initials = "".join(r[:1] for r, _ in out)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        if (i, initials, audit) in done:
            continue
        done.add((i, initials, audit))
        options = [(5, "I", 0, (r, "")) for r in ("user", "assistant")] if len(out) < len(rows) + 3 else []
        if i < len(rows):
            extra = 5 * (found[i] == "truncated")
            options.append((2, "D", 1, None))
            if found[i] not in ("blank", "duplicate"):
                options += [(extra, "K", 1, rows[i][1:])] + [(1 + extra, "R", 1, (r, rows[i][2])) for r in ("user", "assistant")]
        for more, letter, step, turn in options:
            after = out + (turn,) if turn else out
            if all(r for r, _ in after) and legal.fullmatch("".join(r[:1] for r, _ in after)):
                heapq.heappush(queue, (cost + more, audit + letter, i + step, after))


def test_repairs_match_search(spark):
    # Invented turns, with every kind of fault.
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "u"]
    texts = ["Yes.", "No?", "Well", " \n", "", None, "So it is! ", "é.", "Stop.\n"]
    rows = []
    for conv_id in [None, *range(120)]:
        turns = sorted(rng.choice([None, *range(9)]) or 0 for _ in range(rng.randrange(7)))
        rows += [(conv_id, t if t else rng.choice([None, 0]), rng.choice(roles), rng.choice(texts), 1) for t in turns]
    ids = [*range(125), 7]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit int")
    got = {r.conv_id: r for r in repair_report(table, spark.createDataFrame([(i,) for i in ids], "id long")).collect()}
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    held = {k: [(t, r or "", x or "") for _, t, r, x, _ in g] for k, g in groupby(sorted(rows, key=order), lambda r: r[0])}
    assert set(got) == set(held) | set(ids)
    for conv_id, r in got.items():
        own = held.get(conv_id, [])
        cost, audit, out = slow_repair(own)
        found = faults(own)
        numbers = {t for t, _, _ in own if t is not None}
        assert (r.cost, r.audit) == (cost, audit), own
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.blank, r.duplicate, r.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_long_conversation():
    parse = Parse()
    for i in range(20_000):
        parse.add(i, "u", "")
    _, _, _, _, illegal, cost, audit = parse.result()
    assert (illegal, cost, audit) == (19_999, 10_000, "KR" * 10_000)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_report(empty, empty.select("conv_id")).count() == 0
