"""Exact search for the best inner products, with candidates ruled out by their distances to pivots.

By the triangle inequality, two vectors are at least as far apart as their
distances to any pivot differ. Distances to many pivots are computed once for each
vector; the largest difference bounds the distance from below, and with the
vectors' lengths, the inner product from above. A query takes candidates in the
order of these bounds and stops where no bound reaches its k-th best score.

Vectors lie in slices of bounded size. Every query visits every slice, and the
best results of all slices are merged. The bounds rule out much where vectors form
clusters, and little where they spread evenly over many dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table
from cohortkit.sources.storage import run_folder, write_table

TOP = 20
SCALE = 64
PIVOTS = 32
#: Vectors that pivots are chosen from.
PIVOT_SAMPLE = 1024
#: Vectors in a slice, about.
SLICE_ROWS = 4096
#: Queries that are compared with a slice at a time.
QUERY_ROWS = 64
#: Candidates that a query takes first; then twice as many each time.
FIRST_CANDIDATES = 256
#: Scaled components are held within this, so that scores fit 64 bits.
LIMIT = 1 << 24


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: the components times ``scale``, rounded down.

    Rows without an id, and vectors that are null or hold a null or a component
    that is not finite, are left out. A repeated id counts once, with its smallest
    vector. Shorter vectors are filled up with zeros.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int")
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", bad))
    vectors = write_table(usable.select("vec_id", F.transform("embedding", whole).alias("vector")).groupBy("vec_id")
                          .agg(F.min("vector").alias("vector")), run_folder(embeddings.sparkSession, "vectors"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    return vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))))


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each is the one of a sample that is farthest from those before."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    found = np.array([r.vector for r in sample], np.float64)
    chosen, gap = [], np.full(len(found), np.inf)
    for _ in range(min(count, len(found))):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((found - found[chosen[-1]]) ** 2).sum(1))
    return found[chosen] if chosen else found


def matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """A column of lists of equal length, as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with their distance to each pivot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = matrix(batch.column(1), np.float64)
            away = np.stack([np.sqrt(((found - p) ** 2).sum(1)) for p in pivots], 1).astype(np.float32)
            ends = np.arange(0, away.size + 1, len(pivots), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, away.ravel())],
                                             names=["vec_id", "vector", "away"])
    return vectors.mapInArrow(run, "vec_id long, vector array<int>, away array<float>")


class Slice:
    """Candidates of one slice, ready to be searched."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = matrix(rows["vector"].combine_chunks(), np.int64)
        self.squares = (self.vectors ** 2).sum(1).astype(np.float64)
        self.away = np.ascontiguousarray(matrix(rows["away"].combine_chunks(), np.float32).T)
        self.cast: dict = {}

    def candidates(self, square: float) -> np.ndarray:
        """The vectors in the smallest type in which products with a query of this squared length stay exact."""
        most = np.sqrt(square * self.squares.max())
        dtype = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64
        return self.cast.setdefault(dtype, self.vectors.astype(dtype, copy=False))

    def highest_scores(self, squares: np.ndarray, away: np.ndarray) -> np.ndarray:
        """For each query and candidate, a number that their inner product does not exceed."""
        apart = np.zeros((len(away), len(self.ids)), np.float32)
        gap = np.empty_like(apart)
        for pivot, distances in enumerate(self.away):
            np.subtract(away[:, pivot, None], distances, out=gap)
            np.maximum(apart, np.abs(gap, out=gap), out=apart)
        # Distances are rounded, so both steps leave room for that.
        apart = np.maximum(apart - 1e-6 * (away.max() + self.away.max()), 0)
        total = squares[:, None] + self.squares
        return (total * (1 + 1e-6) - apart.astype(np.float64) ** 2) / 2

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the query's best candidates, which are taken in the order of their bounds."""
        order = np.argsort(-bounds)
        found = self.candidates(float((query ** 2).sum()))
        query = query.astype(found.dtype)
        scores, ids = np.empty(0, np.int64), np.empty(0, np.int64)
        at, step = 0, FIRST_CANDIDATES
        while at < len(order) and (len(scores) < top or bounds[order[at]] >= scores[-1]):
            rows = order[at:at + step]
            fresh = (found[rows] @ query).astype(np.int64)
            good = self.ids[rows] != own
            if len(scores) == top:
                good &= fresh >= scores[-1]
            scores, ids = np.append(scores, fresh[good]), np.append(ids, self.ids[rows[good]])
            best = np.lexsort((ids, -scores))[:top]
            scores, ids = scores[best], ids[best]
            at, step = at + step, 2 * step
        return scores, ids


def search_slices(rows: DataFrame, top: int) -> DataFrame:
    """The ``top`` results of each query in each slice, from rows that come slice by slice, candidates first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_id, gathered, here = None, [], None
        for whole in batches:
            keys = whole.column("slice").to_numpy()
            asks = whole.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if start == end:
                    continue
                part = whole.slice(start, end - start)
                if keys[start] != slice_id:
                    slice_id, gathered, here = keys[start], [], None
                if not asks[start]:
                    gathered.append(part)
                    continue
                if here is None:
                    here, gathered = Slice(gathered), []
                for at in range(0, part.num_rows, QUERY_ROWS):
                    yield answers(here, part.slice(at, QUERY_ROWS))

    def answers(here: Slice, asked: pa.RecordBatch) -> pa.RecordBatch:
        ids = asked.column("vec_id").to_numpy()
        queries = matrix(asked.column("vector"), np.int64)
        bounds = here.highest_scores((queries ** 2).sum(1).astype(np.float64), matrix(asked.column("away"), np.float32))
        found = [here.search(i, q, b, top) for i, q, b in zip(ids, queries, bounds)]
        columns = [np.repeat(ids, [len(s) for s, _ in found]), np.concatenate([i for _, i in found]),
                   np.concatenate([s for s, _ in found])]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])
    return rows.mapInArrow(run, "query_id long, vec_id long, score long")


def best_matches(embeddings: DataFrame, queries: Column, top: int = TOP, scale: int = SCALE, pivots: int = PIVOTS,
                 slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The ``top`` vectors with the highest inner product for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller vec_id. A
    vector is no match of itself. ``scaled_vectors`` says which rows take part and how.
    An empty table has no matches, and neither has the only vector of a table.
    """
    vectors = scaled_vectors(embeddings, scale)
    table = write_table(pivot_table(vectors, choose_pivots(vectors, pivots)), run_folder(embeddings.sparkSession, "pivots"))
    slices = max(1, -(-table.count() // slice_rows))
    candidates = table.select(F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int").alias("slice"), F.lit(False).alias("is_query"), "*")
    asked = table.where(queries).select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
                                        F.lit(True).alias("is_query"), "*")
    dealt = candidates.unionByName(asked).repartitionById(slices, F.col("slice")).sortWithinPartitions("slice", "is_query")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (search_slices(dealt, top).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def best_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """The best matches of every twentieth vector among all vectors."""
    return best_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
