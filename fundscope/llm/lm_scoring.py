"""Language-model scores: a log-bilinear model of neighbouring words, trained by noise-contrastive estimation.

Frequent words, more of them the larger the corpus, are units of their own; all others share a unit with words of
the same ending. The
model scores a unit after another by the product of their vectors plus a bias, and a word within its unit by
its frequency, so a text has a proper probability over all words seen and one unseen word.

The corpus is read three times: to count words, to count pairs of units, and to score. Training needs only
the pair counts, a table of fixed size, over which it takes exact expectations. Rare words are too many to
send to every task; their counts are joined to the documents that hold them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.shared import materialise, read_table

# Words that stand often enough in the training texts get a vector of their own, up to this many: training needs the
# counts of all pairs of units, which grow with the square of their number.
FREQUENT_UNITS = 2048
LEAST_COUNT = 20
ENDING_UNITS = 1024
UNITS = FREQUENT_UNITS + ENDING_UNITS
ENDING_BYTES = 3
DICTIONARY_WORDS = 200_000
COUNTER_WORDS = 300_000
SMOOTHING = 0.1
VECTOR, ROUNDS, PARTS, RATE, NOISE = 32, 60, 8, 0.05, 10.0
END = ""  # no word is empty, so this stands for the end of a text


def _ending_unit(word: bytes) -> int:
    return FREQUENT_UNITS + zlib.crc32(word[-ENDING_BYTES:]) % ENDING_UNITS


def _texts(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[list[bytes]]:
    """Lower-cased (A-Z) words of each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for text in batch.column(column).slice(at, 256).to_pylist():
                yield (text or b"").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all ``texts`` (one binary column), text ends included; ``ending`` is the word's shared unit."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush():
            words = list(counts)
            columns = [pa.array(words, pa.binary()).cast(pa.string()), pa.array(map(_ending_unit, words), pa.int32()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

        for words in _texts(batches):
            counts.update(words)
            counts[END.encode()] += 1
            if len(counts) >= COUNTER_WORDS:
                yield flush()
        yield flush()

    return texts.mapInArrow(count, "word string, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Units and smoothed counts of the dictionary's words, and the weight of each unit."""

    def __init__(self, words: list[str], endings: np.ndarray, counts: np.ndarray, ending_weights: np.ndarray, total: int, types: int):
        order = np.lexsort((np.array(words, dtype=object), -counts)) if len(words) else np.empty(0, np.int64)
        frequent = [k for k in order[:FREQUENT_UNITS].tolist() if words[k] != END and counts[k] >= LEAST_COUNT][:FREQUENT_UNITS - 1]
        units = endings.astype(np.int64)
        units[frequent] = np.arange(1, len(frequent) + 1)
        self.weights = np.full(UNITS, SMOOTHING)  # each unit may hold the unseen word
        self.weights[FREQUENT_UNITS:] += ending_weights
        end = [k for k, word in enumerate(words) if word == END]
        for k in frequent + end:
            self.weights[endings[k]] -= counts[k] + SMOOTHING
        units[end] = 0
        self.weights[0] = SMOOTHING + sum(counts[k] for k in end)
        self.weights[1:len(frequent) + 1] = counts[frequent] + SMOOTHING
        self.place = {word.encode(): k for k, word in enumerate(words)}
        self.units = np.r_[units, 0]
        self.log_counts = np.r_[np.log10(counts + SMOOTHING), 0.0]
        self.end_count = sum(int(counts[k]) for k in end)
        self.total, self.log_scale = total, float(np.log10(total + SMOOTHING * (types + 1)))

    def places(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the dictionary, -1 if it isn't there."""
        get = self.place.get
        return np.array([get(word, -1) for word in words], dtype=np.int64)

    def units_of(self, words: list[bytes], places: np.ndarray) -> np.ndarray:
        units = self.units[places]
        rare = np.flatnonzero(places < 0)
        units[rare] = [_ending_unit(words[k]) for k in rare.tolist()]
        return units


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """The dictionary holds the words above a count, chosen so that at most ``DICTIONARY_WORDS`` do, and the end."""
    level = F.floor(16 * F.log2("n")).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    least, held = 1 << 30, 0
    for row in levels:
        held += row.words
        if held > DICTIONARY_WORDS:
            break
        least = row.level
    frequent = counts.where((level >= least) | (F.col("word") == END)).orderBy("word").toArrow()
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    weights = np.zeros(ENDING_UNITS)
    for row in sums:
        weights[row.ending - FREQUENT_UNITS] = row.n + SMOOTHING * row.words
    return Vocabulary(frequent["word"].to_pylist(), frequent["ending"].to_numpy().copy(), frequent["n"].to_numpy(),
                      weights, sum(r.n for r in sums), sum(r.words for r in sums))


def count_pairs(texts: DataFrame, vocabulary) -> np.ndarray:
    """How often each unit follows each other one, a text's end before its first word; [before, after]."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table, waiting, held = vocabulary.value, np.zeros(UNITS * UNITS, np.int32), [], 0

        def add() -> None:
            pair, n = np.unique(np.concatenate(waiting), return_counts=True)
            table[pair] += n.astype(np.int32)

        for words in _texts(batches):
            units = np.r_[0, known.units_of(words, known.places(words)), 0]
            waiting.append((units[:-1] * UNITS + units[1:]).astype(np.int32))
            held += len(words)
            if held > 1_000_000:
                add()
                waiting, held = [], 0
        if waiting:
            add()
        seen = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(table[seen])], ["pair", "n"])

    found = texts.mapInArrow(count, "pair int, n int").groupBy("pair").agg(F.sum("n").cast("float").alias("n")).toArrow()
    table = np.zeros(UNITS * UNITS, np.float32)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(UNITS, UNITS)


def train_model(pairs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """log10 P(after | before) for all pairs of units.

    Noise-contrastive estimation tells pairs of the corpus from pairs whose second unit is drawn by its own
    frequency. Each step takes a random part of the first units; its gradients are expectations over all their
    pairs, by matrix products, with Adam's step sizes.
    """
    rng = np.random.default_rng(0)
    unigram = (weights / weights.sum()).astype(np.float32)
    total = max(float(pairs.sum(dtype=np.float64)), 1.0)
    offset = np.log(NOISE * unigram)
    values = [rng.normal(0, 0.1, (len(pairs), VECTOR)).astype(np.float32) for _ in range(2)] + [np.log(unigram)]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    steps = ROUNDS * PARTS if pairs.any() else 0
    for step in range(steps):
        if step % PARTS == 0:
            parts = np.array_split(rng.permutation(len(pairs)), PARTS)
        rows = parts[step % PARTS]
        seen = pairs[rows] / np.float32(total)
        before, after, bias = values[0][rows], values[1], values[2]
        often = seen.sum(axis=1, keepdims=True)
        real = 1 / (1 + np.exp(np.clip(offset - before @ after.T - bias, -30, 30)))
        slope = (NOISE * often * unigram + seen) * real - seen
        # A unit's gradient is divided by its frequency, so that rare ones learn as fast as common ones.
        before_scale, after_scale = 1 / (often + 1e-5), 1 / (seen.sum(axis=0)[:, None] + 1e-5 / PARTS)
        slopes = [before_scale * (slope @ after) + 1e-3 * before, after_scale * (slope.T @ before) + 1e-3 * after, after_scale[:, 0] * slope.sum(axis=0)]
        rate = RATE * (1 - step / steps)
        for k, (g, at, age) in enumerate(zip(slopes, (rows, slice(None), slice(None)), (step // PARTS + 1, step + 1, step + 1))):
            first[k][at] = 0.9 * first[k][at] + 0.1 * g
            second[k][at] = 0.99 * second[k][at] + 0.01 * g * g
            values[k][at] -= rate * (first[k][at] / (1 - 0.9 ** age)) / (np.sqrt(second[k][at] / (1 - 0.99 ** age)) + 1e-6)
    before, after, bias = values
    scores = before @ after.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True, dtype=np.float64)).astype(np.float32)
    return scores / np.float32(np.log(10))


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Documents whose CRC-32 of the id (as text; null: empty) is divisible by ten are held out from training.
    A text's tokens are its words and one end. ``score`` is the log10 probability of the whole text,
    ``base_score`` that of a model which only counts words. A null or empty text is its end alone.
    """
    spark = docs.sparkSession
    held_out = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 10 == 0
    training = docs.where(~held_out).select(F.col(text).cast("binary").alias("text"))
    counts = materialise(count_words(training), "words")
    vocabulary = learn_vocabulary(counts)
    shared = spark.sparkContext.broadcast(vocabulary)
    model = spark.sparkContext.broadcast(train_model(count_pairs(training, shared), vocabulary.weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = shared.value, model.value
        log_weights = np.log10(known.weights)
        for batch in batches:
            rows = []
            for words in _texts(iter([batch]), 1):
                places = known.places(words)
                units = np.r_[0, known.units_of(words, places), 0]
                counted = float(known.log_counts[places].sum()) + np.log10(known.end_count + SMOOTHING)
                moved = float(table[units[:-1], units[1:]].sum(dtype=np.float64))
                rare = [words[k] for k in np.flatnonzero(places < 0).tolist()]
                rows.append((len(words) + 1, len(words) - len(rare) + (known.end_count > 0), counted - (len(words) + 1) * known.log_scale,
                             moved + counted - float(log_weights[units[1:]].sum()), rare))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays[:4], arrays[4].cast(pa.list_(pa.string()))], names)

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"]
    kind = docs.schema[doc_id].dataType.simpleString()
    partial = docs.select(F.col(doc_id), F.col(text).cast("binary")).mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<string>")
    partial = materialise(partial.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (partial.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs")))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    logs = F.coalesce("logs", F.lit(0.0))
    return partial.drop("rare").join(rare, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), (F.col("base_score") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_documents(read_table(spark, tables_dir, "documents"))
