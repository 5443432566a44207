"""Search for the largest inner products, exact and approximate.

Both searches meet queries and candidates in groups of bounded size, score each group with
matrix products, and merge the groups' best rows. Of identical vectors only as many copies as
a result can name take part, those with the smallest ids, so a vector that fills a large share
of the table costs no more than another. Vectors that are NULL or hold NULL or non-finite components
take no part. Shorter vectors count as filled up with zeros.

``top_products`` is exact, on vectors of whole numbers. Candidates are dealt out by descending
length. Scores are summed over axes rotated so that the first ones carry most; once the longest
remaining candidate, or the lengths of the parts not summed yet, cannot lift a candidate above a
query's best so far (Cauchy-Schwarz), it is dropped.

``nearest`` is approximate. Vectors are projected to a few dimensions and ordered along several
shifted Hilbert curves. Each curve is cut into ranges, and a query is compared with the
candidates in the ranges near its own. How near is set from a bounded sample, so that the
recall there exceeds ``RECALL``.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.sources.tables import shared_root

SAMPLE = 4096
CHUNK, LANE, QUERIES = 4096, 4, 4096
CURVES, DIMENSIONS, BITS, RANGES, RECALL = 4, 4, 10, 32, 0.96
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, copies: int | None = None, nonzero: bool = False) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that can take part, at most ``copies`` of equal ones if given."""
    ok = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ok)
    if nonzero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    if copies is None:
        return rows
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return rows.withColumn("copy", order).where(F.col("copy") <= copies).drop("copy")


def matrix(column, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    out = np.zeros((len(size), width))
    out[np.repeat(np.arange(len(size)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = flat
    return out


def best(query: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k largest inner products with other rows, ties to smaller ids: queries, rows, scores."""
    scores = query @ rows.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(query), -np.inf)
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
    q, r = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
    # equal vectors get equal sums here, wherever they stand
    exact = (query[q] * rows[r]).sum(axis=1)
    order = np.lexsort((ids[r], -exact, q))
    q, r, exact = q[order], r[order], exact[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[keep], r[keep], exact[keep]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best distinct rows of each query with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def turned_axes(rows: np.ndarray) -> np.ndarray:
    """Right singular vectors of ``rows`` as columns, those of the largest values first."""
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def _every(n: int):
    """One row for each number below n."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _result(query_ids, ids, scores) -> pa.Table:
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})


def scan_by_length(query: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, axes: np.ndarray, k: int):
    """Exact best rows of each query from candidates of descending length, a chunk at a time."""
    order = np.argsort(-np.linalg.norm(rows, axis=1), kind="stable")
    rows, ids, half = rows[order], ids[order], max(1, rows.shape[1] // 2)
    turned_query, length = query @ axes, np.linalg.norm(query, axis=1)
    rest_query = np.linalg.norm(turned_query[:, half:], axis=1)
    floor = np.full(len(query), -np.inf)
    kept: tuple[np.ndarray, ...] = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for low in range(0, len(rows), CHUNK // 4):
        part, part_ids = rows[low : low + CHUNK // 4], ids[low : low + CHUNK // 4]
        # bounds are rounded in proportion to the lengths
        reach = length * np.linalg.norm(part[0])
        slack = 1e-9 * reach
        active = np.flatnonzero(reach + slack >= floor)
        if not len(active):
            break  # all that follow are shorter
        turned = part @ axes
        bound = turned_query[active, :half] @ turned[:, :half].T + np.outer(rest_query[active], np.linalg.norm(turned[:, half:], axis=1))
        open_rows = np.flatnonzero((bound >= (floor[active] - slack[active])[:, None]).any(axis=0))
        if not len(open_rows):
            continue
        q, r, score = best(query[active], query_ids[active], part[open_rows], part_ids[open_rows], k)
        q, r, score = np.concatenate((kept[0], active[q])), np.concatenate((kept[1], part_ids[open_rows][r])), np.concatenate((kept[2], score))
        order = np.lexsort((r, -score, q))
        q, r, score = q[order], r[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kept = q[place < k], r[place < k], score[place < k]
        floor[q[place == k - 1]] = score[place == k - 1]
    return kept


def top_products(spark: SparkSession, vectors: DataFrame, is_query, k: int = 5, scale: float = 256.0) -> DataFrame:
    """For each row where ``is_query`` holds, the k other rows with the largest integer inner product.

    Components become floor(scale * x); products must stay below 2 ** 53. Ties go to the
    smaller vec_id. Returns query_id, rank, vec_id and score; no rows for an empty table.
    """
    rows = usable(vectors, k + 1)
    path = f"{shared_root(spark)}/lengths-{uuid.uuid4().hex}"
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.floor(x * scale) * F.floor(x * scale))
    chunks = max(1, math.ceil(rows.count() / CHUNK))

    def number(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([TaskContext.get().partitionId()] * batch.num_rows, pa.int32())], [*batch.schema.names, "chunk"])

    dealt = rows.withColumn("length", length).repartitionByRange(chunks, F.desc("length"), "vec_id").drop("length")
    dealt.mapInArrow(number, "vec_id long, vector array<double>, chunk int").write.parquet(path)
    rows = spark.read.schema("vec_id long, vector array<double>, chunk int").parquet(path)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    known = np.zeros((len(sample), width))
    for i, v in enumerate(sample):
        known[i, : len(v)] = np.floor(np.asarray(v) * scale)
    axes = turned_axes(known)
    queries = usable(vectors.where(is_query))
    lanes, cuts = math.ceil(chunks / LANE), max(1, math.ceil(queries.count() / QUERIES))
    asked = queries.withColumn("cut", F.pmod(F.xxhash64("vec_id"), F.lit(cuts)).cast("int")).withColumn("lane", _every(lanes))
    offered = rows.withColumn("lane", F.col("chunk") % lanes).drop("chunk").withColumn("cut", _every(cuts))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _result([], [], [])
        ids = left.column("vec_id").to_numpy()
        q, r, score = scan_by_length(np.floor(matrix(left.column("vector"), width) * scale), ids, np.floor(matrix(right.column("vector"), width) * scale), right.column("vec_id").to_numpy(), axes, k)
        return _result(ids[q], r, score)

    found = asked.groupBy("cut", "lane").cogroup(offered.groupBy("cut", "lane")).applyInArrow(run, FOUND)
    return ranked(found, k).withColumn("score", F.col("score").cast("long"))


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of each row of cell numbers below 2 ** bits."""
    x = cells.astype(np.int64).copy()
    dims = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            high = (x[:, i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(high, low, swap)
            x[:, i] ^= swap
    for i in range(1, dims):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[:, -1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip[:, None]
    place = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            place = (place << 1) | ((x[:, i] >> level) & 1)
    return place


class Curves:
    """Shifted Hilbert orderings fitted to a sample: projections, cells, ranges and their reach."""

    def __init__(self, sample: np.ndarray, k: int) -> None:
        rng, n = np.random.default_rng(3), len(sample)
        width, dims = sample.shape[1], min(DIMENSIONS, sample.shape[1])
        main = turned_axes(sample - sample.mean(0))
        # the first curve follows the directions of largest spread, the others random ones
        self.axes = [main[:, :dims], *(np.linalg.qr(rng.normal(size=(width, width)))[0][:, :dims] for _ in range(CURVES - 1))]
        self.low = [np.min(sample @ a, axis=0) for a in self.axes]
        self.step = [np.maximum(np.ptp(sample @ a, axis=0), 1e-9) * 1.25 / 2**BITS for a in self.axes]
        self.shift = rng.uniform(0, 0.2 * 2**BITS, (CURVES, dims))
        places = [self.places(sample, c) for c in range(CURVES)]
        self.edges = [np.quantile(p, np.linspace(0, 1, RANGES + 1)[1:-1]) for p in places]
        own = np.array([np.searchsorted(e, p, "right") for e, p in zip(self.edges, places, strict=True)])
        asked = np.arange(min(n, 256))
        if n > k + 1:
            q, r, _ = best(sample[asked], asked, sample, np.arange(n), k)
            self.reach = int(np.quantile(np.abs(own[:, q] - own[:, r]).min(axis=0), RECALL, method="higher"))
        else:
            self.reach = RANGES

    def places(self, rows: np.ndarray, curve: int) -> np.ndarray:
        cells = (rows @ self.axes[curve] - self.low[curve]) / self.step[curve] + self.shift[curve]
        return hilbert(np.clip(cells, 0, 2**BITS - 1), BITS)

    def ranges(self, rows: np.ndarray) -> np.ndarray:
        """The range of every row on every curve."""
        return np.array([np.searchsorted(self.edges[c], self.places(rows, c), "right") for c in range(CURVES)]).T


def nearest(spark: SparkSession, vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """For each row where ``is_query`` holds, the k nearest other rows found by inner product.

    Returns query_id, rank, vec_id and score. Zero vectors take no part either. A table with
    no more than k other rows gives all of them.
    """
    rows, queries = usable(vectors, k + 1, True), usable(vectors.where(is_query), nonzero=True)
    size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = size[1] or 1
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = np.zeros((len(sample), width))
    for i, v in enumerate(sample):
        known[i, : len(v)] = v
    curves = Curves(known, k)
    parts, cuts = max(1, math.ceil(size[0] / RANGES / CHUNK / LANE)), max(1, math.ceil(queries.count() / QUERIES))

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                found = curves.ranges(matrix(batch.column("vector"), width))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found.astype(np.int32)), pa.list_(pa.int32()))], [*batch.schema.names, "ranges"])

    placed = "vec_id long, vector array<double>, ranges array<int>"
    part, cut = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"), F.pmod(F.xxhash64("vec_id"), F.lit(cuts)).cast("int")
    offered = (rows.mapInArrow(place, placed).select("vec_id", "vector", part.alias("part"), F.posexplode("ranges").alias("curve", "at"))
               .withColumn("cut", _every(cuts)))
    near = F.explode(F.sequence(F.greatest(F.col("own") - curves.reach, F.lit(0)), F.least(F.col("own") + curves.reach, F.lit(RANGES - 1))))
    asked = (queries.mapInArrow(place, placed).select("vec_id", "vector", cut.alias("cut"), F.posexplode("ranges").alias("curve", "own"))
             .withColumn("at", near).drop("own").withColumn("part", _every(parts)))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _result([], [], [])
        ids, others = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        q, r, score = best(matrix(left.column("vector"), width), ids, matrix(right.column("vector"), width), others, k)
        return _result(ids[q], others[r], score)

    keys = ("curve", "at", "part", "cut")
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(run, FOUND)
    return ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)
