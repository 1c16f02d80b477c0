"""Ranked lexical search: the best documents of a large table for each of many search items.

Two passes over blocks of items:

1. The documents are indexed. Each task turns its documents into shards: for every term that some item
   asks for, the list of documents that hold it. Shards are written as rows of one table, and what the
   weights need of all documents (their number, length and each term's spread) is summed from it.
2. Each shard answers all items. The item's short lists are summed first, term by term, into
   accumulators. These then count as one more list, next to the long ones, in a walk over the documents
   in order. Every list has an upper bound of what it can add to a score. Documents are looked at only
   if they occur in lists whose bounds can lift them into the item's best; in all other lists the walk
   skips ahead to these documents.

A shard's answer holds a few rows per item, so only those are shuffled, never texts or lists.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fundscope.llm.shared import gather, materialise, read_table

TOP = 20
ITEMS_AT_ONCE = 4096
SHARD_DOCUMENTS = 16_384
SHARD_POSTINGS = 4_000_000
# Lists are summed into accumulators while together they hold at most this share of the shard's documents.
SHORT_SHARE = 0.25
WALK_DOCUMENTS = 4096

# Terms are runs of letters, digits and all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats (null: none)."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    return int(np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))))


def index_shards(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Inverted lists of the ``vocabulary`` over ``docs`` (doc_id, text), one row per shard of documents.

    ``words`` are the documents' lengths. ``term`` and ``held`` name each list and its length; ``owner`` and
    ``times`` are all lists end to end, as 32-bit numbers: a document's place in the shard and the term's
    number of occurrences there.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = (f"doc_id array<{id_type.simpleString()}>, words array<bigint>, documents bigint, all_words bigint, "
              "term array<int>, held array<int>, owner binary, times binary")
    names = [part.split()[0] for part in schema.split(", ")]

    def shard_row(keys: list, lengths: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        owners = np.repeat(np.arange(len(found), dtype=np.int64), [len(f) for f in found])
        posting, times = np.unique(np.concatenate(found).astype(np.int64) * len(found) + owners, return_counts=True)
        term, held = np.unique(posting // len(found), return_counts=True)
        values = [keys, lengths, sum(n > 0 for n in lengths), sum(lengths), term, held,
                  (posting % len(found)).astype("<i4").tobytes(), times.astype("<i4").tobytes()]
        types = [pa.list_(to_arrow_type(id_type)), pa.list_(pa.int64()), pa.int64(), pa.int64(),
                 pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.get
        keys, lengths, found, postings = [], [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py())
                hits = np.array([t for w in words if (t := known(w)) is not None], dtype=np.int32)
                keys.append(key)
                lengths.append(len(words))
                found.append(hits)
                postings += len(hits)
                if len(keys) == SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                    yield shard_row(keys, lengths, found)
                    keys, lengths, found, postings = [], [], [], 0
        if keys:
            yield shard_row(keys, lengths, found)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(build, schema)


class Postings(NamedTuple):
    """Documents in ascending order with what each adds to a score, and the most that any adds."""

    owner: np.ndarray
    gain: np.ndarray
    bound: int


def postings(owner: np.ndarray, gain: np.ndarray) -> Postings:
    return Postings(owner, gain, int(gain.max()) if len(gain) else 0)


def accumulated(lists: list[Postings], size: int) -> Postings:
    """Several lists summed into one."""
    sums = np.zeros(size, dtype=np.int64)
    for one in lists:
        sums[one.owner] += one.gain
    owner = np.flatnonzero(sums)
    return postings(owner, sums[owner])


def _gains(one: Postings, wanted: np.ndarray) -> np.ndarray:
    """What the list adds to each of the ``wanted`` documents, skipping all others."""
    at = np.minimum(np.searchsorted(one.owner, wanted), len(one.owner) - 1)
    return np.where(one.owner[at] == wanted, one.gain[at], 0)


def best_documents(lists: list[Postings], size: int, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard, with scores, among which are its ``top`` best of at least ``least``.

    Ties with the last of the best are all returned, so that the caller can break them.
    """
    lists = sorted((one for one in lists if one.bound > 0), key=lambda one: len(one.owner))
    room = np.cumsum([len(one.owner) for one in lists]) if lists else np.empty(0)
    short = int(np.searchsorted(room, SHORT_SHARE * size, "right"))
    sums = accumulated(lists[:short], size)
    if len(sums.gain) >= top:  # full scores are no lower than the accumulated part
        least = max(least, int(np.partition(sums.gain, -top)[-top]))
    walk = sorted((one for one in [sums, *lists[short:]] if one.bound), key=lambda one: one.bound)
    reach = np.cumsum([one.bound for one in walk])
    documents, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, size, WALK_DOCUMENTS):
        # Documents that occur only in the first ``weak`` lists can't reach the best.
        weak = int(np.searchsorted(reach, least))
        if weak == len(walk):
            break
        held = [one.owner[slice(*np.searchsorted(one.owner, [start, start + WALK_DOCUMENTS]))] for one in walk[weak:]]
        wanted = np.unique(np.concatenate(held))
        score = np.zeros(len(wanted), dtype=np.int64)
        for k in range(len(walk) - 1, -1, -1):
            if k < weak:
                near = score + reach[k] >= least
                wanted, score = wanted[near], score[near]
            if not len(wanted):
                break
            score += _gains(walk[k], wanted)
        good = score >= least
        documents, scores = np.r_[documents, wanted[good]], np.r_[scores, score[good]]
        if len(scores) > top:
            least = max(least, int(np.partition(scores, -top)[-top]))
            documents, scores = documents[scores >= least], scores[scores >= least]
    return documents, scores


def _answers(index: DataFrame, items: list[dict[int, int]], weights: dict[int, int], documents: int, all_words: int, top: int) -> DataFrame:
    """(item, doc_id, score): for each item, all rows that can be among its ``top`` best documents."""
    id_type = index.schema["doc_id"].dataType.elementType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in items]
        for batch in batches:
            for row in range(batch.num_rows):
                keys, words, term, held, owner, times = (batch.column(c)[row] for c in range(6))
                owner, times = np.frombuffer(owner.as_py(), "<i4"), np.frombuffer(times.as_py(), "<i4").astype(np.int64)
                spread = 75 + 25 * words.values.to_numpy() * documents // max(all_words, 1)
                gain = 1_000_000_000 * times // (1000 * times + 12 * spread[owner])
                ends = np.cumsum(held.values.to_numpy())
                lists = {t: (slice(end - n, end)) for t, n, end in zip(term.values.tolist(), held.values.tolist(), ends.tolist())}
                for k, item in enumerate(items):
                    asked = [postings(owner[lists[t]], gain[lists[t]] * (weights[t] * n)) for t, n in item.items() if t in lists]
                    least = best[k][-1][0] if len(best[k]) == top else 1
                    for place, score in zip(*best_documents(asked, len(words.values), top, least)):
                        best[k].append((int(score), keys[int(place)].as_py()))
                    best[k].sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1]))
                    del best[k][top:]
        rows = [(k, key, score) for k, hits in enumerate(best) for score, key in hits]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), to_arrow_type(id_type), pa.int64()))],
                                         ["item", "doc_id", "score"])

    return (index.select("doc_id", "words", "term", "held", "owner", "times")
            .mapInArrow(search, f"item int, doc_id {id_type.simpleString()}, score bigint"))


def _ranked(docs: DataFrame, asked: list, id_type: str, top: int) -> DataFrame:
    """(item_id, rank, doc_id, score) of a bounded list of items."""
    vocabulary: dict[bytes, int] = {}
    items = [{vocabulary.setdefault(w, len(vocabulary)): n for w, n in Counter(terms(bytes(row.text or b""))).items()} for row in asked]
    index = materialise(index_shards(docs, vocabulary), "inverted-lists")
    total = index.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("all_words"), F.lit(0)).alias("words")).first()
    spread = index.select(F.explode(F.arrays_zip("term", "held")).alias("list")).groupBy("list.term").agg(F.sum("list.held").alias("held"))
    weights = {row.term: term_weight(total.documents, row.held) for row in spread.collect()}
    answers = _answers(index, items, weights, total.documents, total.words, top)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ids = docs.sparkSession.createDataFrame([(k, row.item_id) for k, row in enumerate(asked)], f"item int, item_id {id_type}")
    return (answers.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(ids), "item")
            .select("item_id", "rank", "doc_id", "score"))


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` best documents of each item by BM25 in whole numbers: (item_id, rank, doc_id, score).

    Only documents with a score above 0 are returned; equal scores go by ascending id, null ids last. Null
    and termless texts match nothing. Repeated documents are ranked each; repeated rows of an item count
    once, and different texts under one id are items of their own. Any number of items is answered, in
    blocks of about ``ITEMS_AT_ONCE``.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("binary").alias("text")).distinct()
    id_type = asked.schema["item_id"].dataType.simpleString()
    blocks = -(-asked.count() // ITEMS_AT_ONCE)
    if blocks <= 1:
        return _ranked(named, asked.collect(), id_type, top)
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return gather((_ranked(named, asked.where(block_of == block).collect(), id_type, top) for block in range(blocks)), "ranked")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item, by its whole text."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
