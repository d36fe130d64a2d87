"""Near-duplicate embeddings by graph search over overlapping shards.

Different vectors are dealt to the shards of their nearest centres, each to more than one. In a
shard every vector is linked to near neighbours that lie in different directions, and the
neighbour lists of both ends are united. A search starts at the shard's middle, walks towards its
query, and once in range keeps expanding whatever is near enough. What it finds is verified in
double precision. A shard with too many vectors is cut into blocks, and each pair of blocks is
searched on its own, so that no task grows with the densest region.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.rows import stored
from strata.session import read_table

#: Least cosine of linked vectors.
THRESHOLD = 0.95
#: Different vectors in a shard, about; shards a vector is dealt to; and most shards.
SHARD_ROWS, OVERLAP, MOST_SHARDS = 1_000, 2, 4_096
#: Vectors that the centres are fitted on, at most; all vectors are indexed.
SAMPLE_ROWS = 20_000
#: Most vectors of a block.
BLOCK_ROWS = 3_000
#: Nearest vectors considered as neighbours, neighbours kept, and how much closer to a kept
#: neighbour than to the vector itself another must be to be left out.
CANDIDATES, NEIGHBOURS, SPREAD = 64, 20, 1.2
#: Steps without progress after which a search stops, and how far below the threshold it expands.
PATIENCE, SLACK = 16, 0.05
#: Vectors expanded in one step over all queries.
AT_ONCE = 1 << 18


def centres(sample: np.ndarray, n: int, rounds: int = 6) -> np.ndarray:
    """``n`` unit vectors that each stand for a part of the sample of unit vectors."""
    if not n:
        return np.zeros((1, sample.shape[1]), sample.dtype)
    found = sample[np.random.default_rng(0).permutation(len(sample))[:n]]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ found.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 2048 + 1)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 0, sums / np.maximum(length, 1e-30), found)
    return found


class Graph:
    """A flat neighbour graph over the rows of ``x``, all reachable from the middle one."""

    def __init__(self, x: np.ndarray):
        self.x, n = x, len(x)
        near = x @ x.T
        np.fill_diagonal(near, -2)
        self.entry = int((x @ x.mean(axis=0)).argmax())
        k = min(CANDIDATES, n - 1)
        some = np.argpartition(-near, k - 1, axis=1)[:, :k]
        some = np.concatenate([some, np.random.default_rng(0).integers(0, n, (n, 8))], axis=1)
        some = np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, axis=1), axis=1), axis=1)
        far = 1 - np.take_along_axis(near, some, axis=1)
        left = some != np.arange(n)[:, None]
        edges = []
        for _ in range(NEIGHBOURS):
            first = left.argmax(axis=1)
            having = np.flatnonzero(left[np.arange(n), first])
            kept = some[having, first[having]]
            edges.append(np.stack([having, kept]))
            own = near[kept[:, None], some[having]]
            left[having] &= (SPREAD**2 * (1 - own) > far[having]) & (some[having] != kept[:, None])
        edges = np.concatenate(edges, axis=1)
        self._link(np.concatenate([edges, edges[::-1]], axis=1))
        seen = self._reached()
        while not seen.all():
            lost = np.flatnonzero(~seen)
            there = np.flatnonzero(seen)
            bridges = np.stack([there[near[np.ix_(lost, there)].argmax(axis=1)], lost])
            self._link(np.concatenate([self.edges, bridges], axis=1))
            seen = self._reached()

    def _link(self, edges: np.ndarray) -> None:
        n = len(self.x)
        codes = np.unique(edges[0].astype(np.int64) * n + edges[1])
        self.edges = np.stack([codes // n, codes % n])
        self.first = np.searchsorted(self.edges[0], np.arange(n + 1))

    def _reached(self) -> np.ndarray:
        seen = np.zeros(len(self.x), bool)
        new = np.array([self.entry])
        while len(new):
            seen[new] = True
            new = np.unique(self.after(new)[1])
            new = new[~seen[new]]
        return seen

    def after(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of ``nodes``, with the place in ``nodes`` that each belongs to."""
        n = self.first[nodes + 1] - self.first[nodes]
        owner = np.repeat(np.arange(len(nodes)), n)
        return owner, self.edges[1][np.arange(len(owner)) + np.repeat(self.first[nodes] - np.append(0, np.cumsum(n)[:-1]), n)]

    def search(self, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row of ``x`` whose product reaches the threshold, or nearly."""
        n, m = len(queries), len(self.x)
        seen, waiting = np.zeros((n, m), bool), np.full((n, m), -2, np.float32)
        found = []

        def visit(q: np.ndarray, node: np.ndarray) -> None:
            new = np.unique((q * m + node)[~seen[q, node]])
            q, node = new // m, new % m
            near = np.einsum("ij,ij->i", queries[q], self.x[node])
            seen[q, node], waiting[q, node] = True, near
            np.maximum.at(best, q, near)
            hit = near >= threshold - 1e-3
            found.append(np.stack([q[hit], node[hit]]))

        best, idle = np.full(n, -2, np.float32), np.zeros(n, int)
        visit(np.arange(n), np.full(n, self.entry))
        while True:
            going = np.flatnonzero(idle <= PATIENCE)
            node = waiting[going].argmax(axis=1)
            open_ = waiting[going, node] > -2
            q, node = going[open_], node[open_]
            near_q, near_node = np.nonzero(waiting >= threshold - SLACK)
            q, node = np.concatenate([q, near_q[:AT_ONCE]]), np.concatenate([node, near_node[:AT_ONCE]])
            if not len(q):
                return tuple(np.concatenate(found, axis=1))
            waiting[q, node] = -2
            before = best.copy()
            owner, after = self.after(node)
            visit(q[owner], after)
            idle[going] += 1
            idle[best > before] = 0


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches by the links ``a``, ``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, filled up with zeros to ``width``."""
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        own = v.values.to_numpy(zero_copy_only=False)
        out[i, : len(own)] = own
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _linked(rows: pa.Table, shard: int, a: int, b: int, width: int, threshold: float) -> pa.Table:
    """Links between the blocks ``a`` and ``b`` of a shard: their number for each vector, and a common root."""
    x, block = _matrix(rows["vector"], width), rows["block"].to_numpy()
    one, two = np.flatnonzero(block == a), np.flatnonzero(block == b)
    n, shards = rows["n"].to_numpy(), np.array(rows["shards"].to_pylist())
    i = j = np.zeros(0, np.int64)
    if min(len(one), len(two)) > (a == b):
        small = x.astype(np.float32)
        q, node = Graph(small[one]).search(small[two], threshold) if len(one) > 1 else (np.arange(len(two)), np.zeros(len(two), int))
        i, j = two[q], one[node]
        codes = np.unique(np.minimum(i, j) * len(x) + np.maximum(i, j))
        i, j = codes // len(x), codes % len(x)
        true = np.concatenate(
            [np.einsum("ij,ij->i", x[i[s : s + AT_ONCE]], x[j[s : s + AT_ONCE]]) >= threshold for s in range(0, len(i), AT_ONCE)] or [i == 0]
        )
        i, j = i[true & (i != j)], j[true & (i != j)]
    # Two vectors may meet in several shards; the first of them counts the link.
    common = np.where((shards[i][:, :, None] == shards[j][:, None, :]).any(axis=2), shards[i], 1 << 30)
    counted = common.min(axis=1, initial=1 << 30) == shard
    links = np.bincount(i[counted], n[j[counted]], len(x)) + np.bincount(j[counted], n[i[counted]], len(x))
    node = rows["node"].to_numpy()
    return pa.table({"node": node, "links": links.astype(np.int64), "root": node[roots(len(x), i, j)]})


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row for each vector with the number of vectors linked to it and the group that links form.

    Vectors link when their cosine reaches ``threshold``. Null, empty and zero vectors, and those
    with null or non-finite components, link with nothing; shorter vectors count as filled up with
    zeros. Equal vectors are searched once. ``component_id`` is the smallest id in the group, null
    ids aside, and the row that carries it is kept. Rows that repeat an id are vectors of their own.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).withColumn("usable", usable)
    keys = [F.xxhash64("vector").alias("key"), F.xxhash64(F.lit("second"), "vector").alias("key2")]
    rows = rows.select("vec_id", "usable", "vector", *keys)
    different = stored(
        rows.filter("usable")
        .groupBy("key", "key2")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    size = different.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = size.width or 1
    sample = different.orderBy(F.xxhash64("key")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    middle = centres(_matrix(sample, width).astype(np.float32), min(MOST_SHARDS, -(-size.n // SHARD_ROWS), len(sample)))
    overlap = min(OVERLAP, len(middle))

    def assign(batches):
        for batch in batches:
            near = _matrix(batch["vector"], width).astype(np.float32) @ middle.T
            own = np.sort(np.argpartition(-near, overlap - 1, axis=1)[:, :overlap], axis=1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, own.size + 1, overlap, dtype=np.int32)), pa.array(own.ravel()))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["n"], batch["vector"], lists], ["node", "n", "vector", "shards"])

    assigned = different.select("node", "n", "vector").mapInArrow(assign, "node long, n long, vector array<double>, shards array<int>")
    dealt = stored(assigned.withColumn("shard", F.explode("shards")), "shards")
    blocks = dealt.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("block", o).alias("a"), F.greatest("block", o).alias("b")))
    meetings = dealt.join(F.broadcast(blocks), "shard").withColumn("block", own_block).withColumn("meeting", F.explode(meets))

    def search(key: tuple, table: pa.Table) -> pa.Table:
        return _linked(table, *(k.as_py() for k in key), width, threshold)

    columns = [F.col("meeting.a").alias("a"), F.col("meeting.b").alias("b"), "node", "n", "vector", "shards", "block"]
    found = stored(
        meetings.select("shard", *columns).groupBy("shard", "a", "b").applyInArrow(search, "node long, links long, root long"), "links"
    )
    linked = connected_components(found.select("node", "root"))
    grouped = (
        different.select("node", "key", "key2", "first_id", "n")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of = grouped.join(names, "component").select("key", "key2", (F.col("links") + F.col("n") - 1).alias("links"), "component_id")
    of = of.withColumn("usable", F.lit(True))
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.drop("vector").join(of, ["key", "key2", "usable"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def recall(vectors: DataFrame, found: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", queries: int = 1000) -> float:
    """The share of true links that ``found`` has, for a bounded number of vectors drawn by hash.

    Each drawn vector is compared with every other one. Ids may not repeat.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.filter(finite)
    drawn = rows.orderBy(F.xxhash64("vec_id")).limit(queries).toArrow()
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    ids, q = drawn["vec_id"].to_numpy(), _matrix(drawn["vector"], width)

    def count(batches):
        for batch in batches:
            links = (_matrix(batch["vector"], width) @ q.T >= THRESHOLD).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["vec_id", "links"])

    true = rows.mapInArrow(count, "vec_id long, links long").groupBy("vec_id").agg((F.sum("links") - 1).alias("links"))
    both = true.join(found, "vec_id").agg(F.sum("links").alias("true"), F.sum(F.least("links", "n_links")).alias("found")).first()
    return both.found / both.true if both.true else 1.0


def run_link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors among all ``embeddings``."""
    return link_vectors(read_table(spark, folder, "embeddings"))
