"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are indexed by an inverted multi-index. Each half of the dimensions has a codebook of its own; a
pair of codewords is a cell. The table is written in cell order, and each task indexes the cells it reads.

For an anchor, the score of a row is its inner product, the sum of two half-scores. A codeword's half-score
plus the reach of its radius bounds the half-scores of all its rows, so the sum of two bounds a cell. A heap
visits the cells from the highest bound down (the multi-sequence algorithm). The visit ends when the bound
falls below what every open window of the anchor still accepts: what it holds then is certified to be
exact. Two searches run: for the anchor's best positives, and then for the best negatives in the window of
scores that each positive opens.

Anchors are answered in blocks, against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fundscope.llm.shared import gather, materialise

POSITIVES, NEGATIVES = 5, 10
# Per cent of the positive's score that a negative's must reach and not exceed.
WINDOW = (30, 90)
SCALE = 256
ANCHORS_AT_ONCE = 2048
MAX_SAMPLE = 16_384
CELL_ROWS, MAX_CODEWORDS, TRAINING_ROUNDS = 256, 256, 10
SHARD_NUMBERS = 1 << 22
SCORED_AT_ONCE = 1 << 19

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Shape(NamedTuple):
    """What all tasks must know of the vectors: their length, where the halves meet, a type with exact products, the codebooks."""

    size: int
    half: int
    exact: str
    codebooks: tuple[np.ndarray, np.ndarray]


def exact_type(size: int, greatest: float) -> str:
    """The fastest number type that holds every inner product without rounding."""
    product = size * greatest * greatest
    return "float32" if product < 2**24 else "float64" if product < 2**53 else "int64"


def nearest_codeword(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ codebook.T - (codebook**2).sum(axis=1) / 2, axis=1)


def train_codebook(vectors: np.ndarray, codewords: int) -> np.ndarray:
    """Centres of ``codewords`` clusters by k-means."""
    start = np.random.default_rng(0).choice(len(vectors), min(codewords, len(vectors)), replace=False)
    centres = vectors[start].astype(np.float64)
    for _ in range(TRAINING_ROUNDS):
        near = nearest_codeword(vectors, centres)
        order = np.argsort(near, kind="stable")
        held, first, count = np.unique(near[order], return_index=True, return_counts=True)
        centres[held] = np.add.reduceat(vectors[order], first, axis=0) / count[:, None]
    return centres


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(bound, i, j) over all pairs of half-bounds, from the highest sum down."""
    one, other = np.argsort(-first), np.argsort(-second)
    a, b = first[one].tolist(), second[other].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(one[i]), int(other[j])
        if j + 1 < len(b):
            heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


class Best:
    """For each window of each anchor its first rows: highest scores first, equal scores by smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.least, self.high, self.keep = low.copy(), high, keep
        self.rows = np.empty((0, 4), np.int64)

    def add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        at, window = np.nonzero((score[:, None] >= self.least[anchor]) & (score[:, None] <= self.high[anchor]))
        rows = np.r_[self.rows, np.c_[anchor[at], window, score[at], ids[at]]]
        rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
        list_of = rows[:, 0] * self.high.shape[1] + rows[:, 1]
        place = np.arange(len(rows)) - np.searchsorted(list_of, list_of)
        self.rows = rows[place < self.keep]
        last = rows[place == self.keep - 1]
        self.least[last[:, 0], last[:, 1]] = last[:, 2]


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class MultiIndex:
    """The cells of one shard of rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: np.ndarray, shape: Shape):
        order = np.lexsort((codes[:, 1], codes[:, 0]))
        self.ids, self.labels, codes = ids[order], labels[order], codes[order]
        self.vectors = vectors[order].astype(shape.exact)
        self.half = shape.half
        starts = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]).any(axis=1)])
        self.bounds = np.r_[starts, len(codes)]
        self.centres, self.radii, places = [], [], []
        for k, codebook in enumerate(shape.codebooks):
            used, place = np.unique(codes[:, k], return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, place, np.linalg.norm(self._half(self.vectors, k) - codebook[codes[:, k]], axis=1))
            self.centres.append(codebook[used])
            self.radii.append(radius)
            places.append(place[starts])
        self.cell = np.full((len(self.centres[0]), len(self.centres[1])), -1)
        self.cell[places[0], places[1]] = np.arange(len(starts))
        self.scored = 0

    def _half(self, vectors: np.ndarray, k: int) -> np.ndarray:
        return (vectors[:, self.half:] if k else vectors[:, :self.half]).astype(np.float64)

    def _half_bounds(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """The most that a row of each codeword can add to each anchor's score, with room for rounding."""
        half, length = self._half(vectors, k), np.linalg.norm(self._half(vectors, k), axis=1)[:, None]
        reach = length * self.radii[k]
        return half @ self.centres[k].T + reach + 1e-9 * (reach + length * np.linalg.norm(self.centres[k], axis=1)) + 1

    def search(self, anchors: Anchors, best: Best, same_label: bool) -> None:
        """Adds to ``best`` every row of the shard that belongs there."""
        first, second = self._half_bounds(anchors.vectors, 0), self._half_bounds(anchors.vectors, 1)
        visits = {k: cells_by_bound(first[k], second[k]) for k in range(len(anchors.ids))}
        vectors, step = anchors.vectors.astype(self.vectors.dtype), 2
        while visits:
            asking: dict[int, list[int]] = {}
            for k, cells in list(visits.items()):
                least, taken = best.least[k].min(), 0
                for bound, i, j in islice(cells, step):
                    if bound < least:
                        break
                    taken += 1
                    if self.cell[i, j] >= 0:
                        asking.setdefault(int(self.cell[i, j]), []).append(k)
                if taken < step:
                    del visits[k]
            for cell, who in asking.items():
                self._score(cell, np.array(who), vectors, anchors, best, same_label)
            step *= 2

    def _score(self, cell: int, who: np.ndarray, vectors: np.ndarray, anchors: Anchors, best: Best, same_label: bool) -> None:
        stride = max(SCORED_AT_ONCE // len(who), 1)
        for start in range(self.bounds[cell], self.bounds[cell + 1], stride):
            rows = slice(start, min(start + stride, self.bounds[cell + 1]))
            score = (vectors[who] @ self.vectors[rows].T).astype(np.int64)
            wanted = ((anchors.labels[who][:, None] == self.labels[rows]) == same_label) & (anchors.ids[who][:, None] != self.ids[rows])
            wanted &= (score >= best.least[who].min(axis=1)[:, None]) & (score <= best.high[who].max(axis=1)[:, None])
            at, row = np.nonzero(wanted)
            self.scored += score.size
            if len(at):
                best.add(who[at], score[at, row], self.ids[rows][row])


def _numbers(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def indexed_vectors(rows: DataFrame) -> tuple[DataFrame, Shape, int]:
    """``rows`` (id, label, anchor, vector of whole numbers) written in the order of their cells, and the number of anchors."""
    rows = materialise(rows, "vectors")
    seen = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("size"),
                    F.max(F.greatest(F.abs(F.array_max("vector").cast("double")), F.abs(F.array_min("vector").cast("double")))).alias("greatest")).first()
    size = max(seen.size or 0, 2)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("vector"))))
    share = 1_000_000 * MAX_SAMPLE // max(seen.rows, 1)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("vector").toArrow().column(0).combine_chunks()
    sample = _numbers(sample, size).astype(np.float64) if len(sample) else np.zeros((1, size))
    half, codewords = size // 2, min(max(isqrt(seen.rows // CELL_ROWS), 1), MAX_CODEWORDS)
    shape = Shape(size, half, exact_type(size, seen.greatest or 0), (train_codebook(sample[:, :half], codewords), train_codebook(sample[:, half:], codewords)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _numbers(batch.column("vector"), size).astype(np.float64)
            codes = [nearest_codeword(part, book) for part, book in zip((vectors[:, :half], vectors[:, half:]), shape.codebooks)]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in codes), *batch.columns],
                                             ["first", "second", *batch.schema.names])

    coded = rows.select("id", "label", "anchor", "vector").mapInArrow(
        encode, "first int, second int, id bigint, label bigint, anchor boolean, vector array<bigint>")
    cells = ["first", "second", "id"]
    return materialise(coded.repartitionByRange(*cells).sortWithinPartitions(*cells), "multi-index"), shape, seen.anchors


def best_rows(index: DataFrame, shape: Shape, anchors: Anchors, low: np.ndarray, high: np.ndarray, keep: int, same_label: bool) -> DataFrame:
    """(anchor, window, score, id, rank): the first ``keep`` rows of each score window of each anchor (both by their place)."""
    shard_rows = max(SHARD_NUMBERS // shape.size, 1024)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(low, high, keep)

        def visit(shard: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(shard).combine_chunks()
            columns = {name: table.column(name).combine_chunks() for name in table.column_names}
            ids, labels, first, second = (columns[name].to_numpy() for name in ("id", "label", "first", "second"))
            MultiIndex(ids, labels, _numbers(columns["vector"], shape.size), np.c_[first, second], shape).search(anchors, best, same_label)

        shard, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, shard_rows):
                shard.append(batch.slice(at, shard_rows))
                held += shard[-1].num_rows
                if held >= shard_rows:
                    visit(shard)
                    shard, held = [], 0
        if held:
            visit(shard)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows.T.copy()], ["anchor", "window", "score", "id"])

    found = index.select("id", "label", "first", "second", "vector").mapInArrow(search, "anchor bigint, window bigint, score bigint, id bigint")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, anchor: Column, row_id: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = SCALE,
                   positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    A component x counts as floor(scale * x). An anchor's positives are the ``positives`` other rows of its
    label with the highest inner products; each is returned with the ``negatives`` highest-scoring rows of
    other labels whose score lies within ``window`` per cent of the positive's. Equal scores go by smaller id.
    A positive without such rows, as any with a negative score, has no row in the result.

    Ids and labels are whole numbers. Rows with a null id, label, vector or component, or with a component
    that isn't finite, take no part. Of several rows under one id the one with the smallest label and vector
    counts. Shorter vectors end in zeros. Scores must fit 64 bits.
    """
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    given = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & usable).select(
        F.col(row_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"), whole.alias("vector"))
    single = given.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.label", "row.anchor", "row.vector")
    index, shape, count = indexed_vectors(single)
    blocks = max(-(-count // ANCHORS_AT_ONCE), 1)

    def mined(block: int) -> DataFrame:
        held = index.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "label", "vector").toArrow().combine_chunks()
        asked = Anchors(held["id"].to_numpy(), held["label"].to_numpy(),
                        _numbers(held["vector"].combine_chunks(), shape.size) if len(held) else np.zeros((0, shape.size), np.int64))
        everything = np.full((len(held), 1), LOWEST), np.full((len(held), 1), HIGHEST)
        near = best_rows(index, shape, asked, *everything, positives, True).collect()
        low, high = np.full((len(held), positives), HIGHEST), np.full((len(held), positives), LOWEST)
        for row in near:
            if row.score >= 0:
                low[row.anchor, row["rank"] - 1] = -(-window[0] * row.score // 100)
                high[row.anchor, row["rank"] - 1] = window[1] * row.score // 100
        pairs = index.sparkSession.createDataFrame(
            [(row.anchor, row["rank"] - 1, int(asked.ids[row.anchor]), row.id, row.score) for row in near],
            "anchor bigint, window bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        return (best_rows(index, shape, asked, low, high, negatives, False).join(F.broadcast(pairs), ["anchor", "window"])
                .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))

    return gather((mined(block) for block in range(blocks)), "hard-negatives")
