"""Small documents with odd rows, and a brute-force grouping."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key long, key string, size int"


@pytest.fixture
def documents(spark):
    """Makes a table of documents from ``(doc_id, text)`` or ``(doc_id, text, source)``; its further
    columns have names that operators might use themselves."""

    def make(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None, 7, "x", 3) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


def groups(n: int, linked) -> list[int]:
    """The smallest reachable position of each of ``n`` items, by trying all pairs."""
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(n)]
