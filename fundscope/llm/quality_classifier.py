"""Quality classifier: what a document says about itself, and what its site says about it.

A logistic model over a document's words and shape gives its own evidence. Hosts and paths get posterior
shares of good documents by hierarchical empirical Bayes: a path's counts are shrunk towards its host's
share and the host's towards the global one, so a site with few documents says little. A document's final
odds are its own, moved by how far its path's posterior lies from the global share.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.shared import materialise, read_table

BUCKETS = 1 << 17
SHAPES = 8
MAX_TRAINING_DOCUMENTS = 20_000
PASSES, BATCH, RATE, PENALTY = 12, 64, 0.3, 1e-3
TELLING_DEVIATIONS = 4.0
MAX_PRIOR = 1000.0
SITE_WEIGHT = 0.5

_WORD = re.compile(r"[^\W\d_]+")
_buckets: dict[str, int] = {}


def _bucket(word: str) -> int:
    if len(_buckets) > 500_000:
        _buckets.clear()
    return _buckets.setdefault(word, SHAPES + zlib.crc32(word.encode()) % (BUCKETS - SHAPES))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the distinct lower-cased words, and eight numbers on the text's shape."""
    text = text or ""
    lower = text.lower()
    found = _WORD.findall(lower)
    distinct = set(found)
    size, count = max(len(text), 1), max(len(found), 1)
    lines = [line for line in text.split("\n") if line]
    shape = np.array([
        1.0, 1 - len(distinct) / count, min(count, 1000) / 1000, count < 20,
        sum(map(len, found)) / size, sum(a != b for a, b in zip(text[:size:7], lower[:size:7])) * 7 / size,
        1 - len(set(lines)) / max(len(lines), 1), sum(text.count(c) for c in "#*$%&|<>!") / count], dtype=np.float32)
    return np.fromiter({_bucket(w) for w in distinct}, np.int32), np.minimum(shape, 2)


def telling_buckets(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Whether each bucket's words are more common in good or in bad documents than chance explains."""
    counts = [np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == side] or [np.empty(0, np.int32)]), minlength=BUCKETS)
              for side in (0, 1)]
    sizes = [max(int((good == side).sum()), 1) for side in (0, 1)]
    share = (counts[0] + counts[1] + 1) / (sum(sizes) + 2)
    deviation = np.sqrt(share * (1 - np.minimum(share, 0.999)) * (1 / sizes[0] + 1 / sizes[1]))
    return np.abs(counts[0] / sizes[0] - counts[1] / sizes[1]) > TELLING_DEVIATIONS * deviation


def fit(texts: list[np.ndarray], shapes: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic model over the telling buckets and the shape, by Adagrad."""
    telling = telling_buckets(texts, good)
    texts = [text[telling[text]] for text in texts]
    rng, weights, squares = np.random.default_rng(0), np.zeros(BUCKETS, np.float32), np.full(BUCKETS, 1e-2, np.float32)
    share = np.clip(good.mean(), 0.01, 0.99) if len(good) else 0.5
    weights[0] = np.log(share / (1 - share))
    for _ in range(PASSES if 0 < good.sum() < len(good) else 0):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            part = order[at:at + BATCH]
            owner = np.repeat(np.arange(len(part)), [len(texts[k]) for k in part])
            words = np.concatenate([texts[k] for k in part])
            odds = np.bincount(owner, weights[words], len(part)) + shapes[part] @ weights[:SHAPES]
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - good[part]).astype(np.float32)
            touched, place = np.unique(words, return_inverse=True)
            touched = np.r_[np.arange(SHAPES), touched]
            slope = np.r_[error @ shapes[part], np.bincount(place, error[owner], len(touched) - SHAPES)] + PENALTY * weights[touched]
            squares[touched] += slope ** 2
            weights[touched] -= RATE * slope / np.sqrt(squares[touched])
    return weights


def _picked(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < parts


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> np.ndarray:
    """Fits the document model on labelled documents: all, or about ``max_documents`` picked by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and good. Both are picked before they are joined, so only
    the texts of the sample are shuffled.
    """
    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [features(x) for x in batch["text"]]
            yield pd.DataFrame({"words": [w.tobytes() for w, _ in pairs], "shape": [s.tobytes() for _, s in pairs], "good": batch["good"]})

    parts = max(1_000_000 * max_documents // max(labels.count(), 1), 1)
    sample = docs.where(_picked("doc_id", parts)).join(labels.where(_picked("doc_id", parts)), "doc_id").select("text", F.col("good").cast("int").alias("good"))
    rows = sample.mapInPandas(prepare, "words binary, shape binary, good int").collect()
    shapes = np.array([np.frombuffer(r.shape, np.float32) for r in rows], dtype=np.float32).reshape(-1, SHAPES)
    return fit([np.frombuffer(r.words, np.int32) for r in rows], shapes, np.array([r.good for r in rows], dtype=np.float32))


def _prior_documents(groups: DataFrame, parent_share: Column) -> float:
    """Strength of the prior, in documents, by moments: how far the groups' shares spread beyond chance."""
    spread = (F.col("good") / F.col("n") - parent_share) ** 2
    chance = parent_share * (1 - parent_share)
    row = groups.agg(F.sum(F.col("n") * spread).alias("seen"), F.sum(chance).alias("expected"), F.sum(F.col("n") * chance).alias("room")).first()
    extra = (row.seen or 0) - (row.expected or 0)
    return float(np.clip((row.room or 0) / extra, 1.0, MAX_PRIOR)) if extra > 0 else MAX_PRIOR


def site_shares(scored: DataFrame) -> tuple[DataFrame, float, float, float]:
    """(host, path, n, good, host_n, host_good): documents and good ones by path and by host; the global share, and the
    strengths of the global share as a prior of hosts and of a host's share as a prior of its paths.

    ``scored`` has host, path and own: the label where there is one, else the document model's probability.
    """
    paths = materialise(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("good")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = paths.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = (total.good + 1) / (total.n + 2) if total.n else 0.5
    of_hosts = _prior_documents(hosts, F.lit(overall))
    nested = paths.join(hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good")), "host")
    of_paths = _prior_documents(nested, (F.col("host_good") + of_hosts * overall) / (F.col("host_n") + of_hosts))
    return nested, overall, of_hosts, of_paths


def classify(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", path: str = "lang",
             good: str = "good", max_training_documents: int = MAX_TRAINING_DOCUMENTS, site_weight: float = SITE_WEIGHT) -> DataFrame:
    """(doc_id, document_score, site_share, score, kept) for every row of ``docs``.

    ``labels`` gives a boolean ``good`` for some ids; of several labels of one id, one false one counts. Scores are
    probabilities of being good; ``kept`` is a score of one half at least. A document's site share is that of the
    other documents of its path, so that its own evidence counts once. Null and empty texts are judged by their
    shape and site; null hosts and paths count as one of their own. Without both kinds of label all documents
    score the same. Documents are scored where they are read; labels are joined to the scores, not to the texts.
    """
    labels = labels.where(F.col(doc_id).isNotNull() & F.col(good).isNotNull()).groupBy(F.col(doc_id).alias("doc_id")).agg(F.min(good).alias("good"))
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.col(host), F.lit("")).alias("host"),
                        F.coalesce(F.col(path), F.lit("")).alias("path"))
    weights = train(named, labels, max_training_documents)

    @F.pandas_udf("double")
    def odds(texts: pd.Series) -> pd.Series:
        return pd.Series([float(weights[w].sum(dtype=np.float64) + s @ weights[:SHAPES]) for w, s in map(features, texts)], dtype="float64")

    by_text = materialise(named.select("doc_id", "host", "path", odds("text").alias("odds")), "document-odds")
    document_score = 1 / (1 + F.exp(-F.col("odds")))
    scored = by_text.join(labels, "doc_id", "left").select(
        "doc_id", "host", "path", "odds", F.coalesce(F.col("good").cast("double"), document_score).alias("own"))
    sites, overall, of_hosts, of_paths = site_shares(scored)
    others = sites.withColumnsRenamed({"good": "path_good", "n": "path_n"})
    host_share = (F.col("host_good") - F.col("own") + of_hosts * overall) / (F.col("host_n") - 1 + of_hosts)
    site_share = (F.col("path_good") - F.col("own") + of_paths * host_share) / (F.col("path_n") - 1 + of_paths)
    logit = lambda p: F.log(p / (1 - p))
    bounded = F.least(F.greatest("site_share", F.lit(1e-6)), F.lit(1 - 1e-6))
    moved = F.col("odds") + site_weight * (logit(bounded) - float(np.log(overall / (1 - overall))))
    judged = scored.join(others, ["host", "path"]).withColumn("site_share", site_share).select(
        "doc_id", document_score.alias("document_score"), "site_share", (1 / (1 + F.exp(-moved))).alias("score"))
    return judged.withColumn("kept", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: good are those of good quality without toxic language.

    Documents carry no url; their source is the host, and the language section of a source is the path.
    """
    labels = read_table(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return classify(read_table(spark, tables_dir, "documents"), labels)
