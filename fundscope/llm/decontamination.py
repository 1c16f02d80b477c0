"""Finds benchmark passages in training documents, also with some words replaced.

Two fixed masks pick six of up to ten neighbouring words and ignore the others. Equal picks in a
benchmark item and in a document are a hit; a passage of 13 words with any two of them replaced has at
least one. Items of ten to twelve words need four more masks for that, and those of five to nine are looked
up whole; both are only sought where the benchmark has such items. Around each hit the item is laid over the document and the words are compared one by one.
Only built-in functions run. The documents' hashes are matched where they are read: the benchmark's
hashes are broadcast while they are few, else both sides are joined by a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.shared import materialise, read_table, text_key

MASKS = ((0, 1, 2, 3, 4, 6), (0, 2, 3, 7, 8, 9))
SHORT_MASKS = ((0, 1, 3, 5, 6, 8), (0, 1, 4, 5, 7, 8), (0, 2, 3, 5, 6, 7), (0, 1, 2, 3, 4, 5))
WINDOW = 13
MIN_EQUAL = 11
BROADCAST_HASHES = 2_000_000

MIN_ITEM = 5  # shorter items are everyday phrases

_SPAN = max(map(max, MASKS)) + 1


def _tokens(text: Column) -> Column:
    """Hashes of the letter and digit runs of a text, lower-cased."""
    runs = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(runs, lambda w: F.xxhash64(w))


def _masks(words: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find an item of so many words."""
    if words < MIN_ITEM:
        return ()
    return (tuple(range(words)),) if words < _SPAN else MASKS + SHORT_MASKS if words < WINDOW else MASKS


def _seeds(tokens: str, masks: tuple[tuple[int, ...], ...]) -> Column:
    """For each place and mask: the place and the hash of the words that the mask picks."""
    picks = ", ".join(f"xxhash64({sum(1 << p for p in mask)}, {', '.join(f'get({tokens}, i + {p})' for p in mask)})" for mask in masks)
    shortest = min(map(max, masks)) + 1
    return F.expr(f"CASE WHEN size({tokens}) >= {shortest} THEN transform(sequence(0, size({tokens}) - {shortest}), i -> array({picks})) END")


def _benchmark(items: DataFrame, item_id: str, text: str) -> DataFrame:
    return items.select(F.col(item_id).alias("item_id"), _tokens(F.col(text)).alias("words"))


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, text_key, item_id, equal_words, compared_words): a row per document and item found in it.

    A find has a stretch of 13 words (or the whole item, if shorter) of which at most 2 differ. Items of five to
    nine words are found word for word; shorter, empty and null ones never. Equal rows give one find.
    """
    bench = materialise(_benchmark(items, item_id, item_text).distinct(), "benchmark")
    length = F.least(F.size("words"), F.lit(WINDOW))
    lengths: dict[tuple, list[int]] = {}
    for row in bench.select(length.alias("n")).distinct().collect():
        lengths.setdefault(_masks(row.n), []).append(row.n)
    lengths.pop((), None)
    lengths = lengths or {MASKS: [WINDOW]}
    seeds = reduce(DataFrame.union, (
        bench.where(length.isin(found)).select("item_id", F.posexplode(_seeds("words", masks)).alias("at", "picks"))
        .select("item_id", "at", F.explode("picks").alias("seed")) for masks, found in lengths.items())).distinct()
    seeds = materialise(seeds, "seeds")
    sought = tuple(sorted({mask for masks in lengths for mask in masks}))
    if seeds.count() <= BROADCAST_HASHES:
        seeds = F.broadcast(seeds)
    keyed = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    placed = (keyed.select("doc_id", "text_key", _tokens(F.col("text")).alias("tokens"))
              .select("doc_id", "text_key", F.posexplode(_seeds("tokens", sought)).alias("place", "picks"))
              .select("doc_id", "text_key", "place", F.explode("picks").alias("seed")))
    hits = materialise(placed.join(seeds, "seed").select("doc_id", "text_key", "item_id", (F.col("place") - F.col("at")).alias("shift"))
                       .distinct(), "hits")
    hit_texts = hits.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    again = keyed.join(hit_texts, (keyed.text_key == hit_texts.key) & keyed.doc_id.eqNullSafe(hit_texts.id), "left_semi")
    again = again.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", _tokens(F.col("text")).alias("tokens"))
    overlaid = (hits.alias("h").join(again.alias("d"), (F.col("h.text_key") == F.col("d.text_key"))
                                     & F.col("h.doc_id").eqNullSafe(F.col("d.doc_id")))
                .join(bench.alias("b"), F.col("h.item_id").eqNullSafe(F.col("b.item_id")))
                .select("h.doc_id", "h.text_key", "h.item_id", F.size("b.words").alias("item_words"), F.expr(
                    "zip_with(slice(d.tokens, greatest(h.shift, 0) + 1, least(size(b.words) + least(h.shift, 0), "
                    "size(d.tokens) - greatest(h.shift, 0))), slice(b.words, greatest(-h.shift, 0) + 1, "
                    "least(size(b.words) + least(h.shift, 0), size(d.tokens) - greatest(h.shift, 0))), "
                    "(x, y) -> int(x = y))").alias("same")))
    tolerant = (f"exists(sequence(0, greatest(size(same) - {WINDOW}, 0)), i -> "
                f"aggregate(slice(same, i + 1, {WINDOW}), 0, (n, x) -> n + x) >= least({MIN_EQUAL}, size(same) - {WINDOW - MIN_EQUAL}))")
    whole = f"item_words < {_SPAN} AND size(same) = item_words AND NOT array_contains(same, 0)"
    return (overlaid.where(F.expr(f"size(same) >= {_SPAN} AND {tolerant} OR {whole}"))
            .select("doc_id", "text_key", "item_id", F.expr("aggregate(same, 0, (n, x) -> n + x)").alias("equal_words"),
                    F.size("same").alias("compared_words"))
            .groupBy("doc_id", "text_key", "item_id")
            .agg(F.max(F.struct("equal_words", "compared_words")).alias("best"))
            .select("doc_id", "text_key", "item_id", "best.equal_words", "best.compared_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) without the documents that hold a benchmark passage."""
    found = find_passages(docs, items).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    found = materialise(found, "contaminated")
    keyed = docs.withColumn("_text_key", text_key(F.col("text")))
    return keyed.join(found, (keyed._text_key == found._key) & keyed.doc_id.eqNullSafe(found._id), "left_anti").select(*docs.columns)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with a benchmark passage, and the passages found in it."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("text_key")
