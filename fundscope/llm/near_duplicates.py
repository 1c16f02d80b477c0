"""Near-duplicate documents by SimHash, with an exact search for close fingerprints.

Fingerprints of unrelated texts are about 32 bits apart, with little spread, so a vantage-point split
over all 64 bits leaves 95% of the comparisons at each level. The search therefore splits twice:

1. The 64 bits form six blocks. Two fingerprints at most four bits apart agree on two blocks at
   least, so each fingerprint visits the 15 shards named by its pairs of blocks. Shards are small
   and even, whatever the size of the corpus.
2. A shard that still is large holds a crowd of close fingerprints. A vantage-point tree splits it by
   Hamming distance: the triangle inequality rules out pairs whose distances to the vantage point
   differ by more than the limit, and points near the boundary go to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.shared import materialise, read_table, text_key

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LEAF_POINTS = 1024
SMALL_SHARD = 8

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256
_PLACES = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 if it has no word.

    Words are lower-cased (A-Z). A bit is set if more than half of the shingle hashes have it set;
    a text with fewer words than a shingle counts as one shingle.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(token) + 1 for token in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    span = min(shingle_words, len(tokens)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[span:].tolist())], dtype="<u8")
    counts = np.zeros(2048, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.bincount((octets + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = np.einsum("pv,vb->pb", counts.reshape(8, 256), _BITS_OF_BYTE).ravel()
    return int(_PLACES[2 * ones > len(hashes)].sum(dtype=np.uint64).astype(np.int64))


def with_fingerprint(docs: DataFrame, name: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text).cast("binary")))


def _links_by_walk(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``points``: each reached point leaves the search."""
    links, rest = [], points
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                reached, rest = rest[near], rest[~near]
                links += [(at, other) for other in reached]
                frontier += list(reached)
    return links


def close_links(points: np.ndarray, max_bits: int, leaf_points: int = LEAF_POINTS) -> list[tuple[int, int]]:
    """Links that connect all points (unsigned 64-bit) within ``max_bits``, by a vantage-point tree."""
    links, nodes, slack = [], [points], (max_bits + 1) // 2
    while nodes:
        node = nodes.pop()
        if len(node) > leaf_points:
            distance = np.bitwise_count(node ^ node[len(node) // 2]).astype(np.int64)
            cut = int(np.median(distance))
            inner, outer = node[distance <= cut + slack], node[distance > cut - slack]
            if max(len(inner), len(outer)) < 0.8 * len(node):
                nodes += [inner, outer]
                continue
        links += _links_by_walk(node, max_bits)
    return links


def _shard_links(max_bits: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = np.empty(0, np.int64)
        point = np.empty(0, np.uint64)
        for batch in batches:
            shard = np.concatenate([shard, batch["shard"].to_numpy(np.int64)])
            point = np.concatenate([point, batch["point"].to_numpy(np.int64).view(np.uint64)])
            open_from = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            yield _linked(shard[:open_from], point[:open_from], max_bits)
            shard, point = shard[open_from:], point[open_from:]
        yield _linked(shard, point, max_bits)

    return search


def _linked(shard: np.ndarray, point: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within runs of equal ``shard``."""
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(shard)])
    one, other = [], []
    for step in range(1, SMALL_SHARD):
        first = starts[(sizes > step) & (sizes <= SMALL_SHARD)]
        room = sizes[(sizes > step) & (sizes <= SMALL_SHARD)] - step
        at = np.repeat(first - np.r_[0, np.cumsum(room)[:-1]], room) + np.arange(room.sum()) if len(first) else first
        near = np.bitwise_count(point[at] ^ point[at + step]) <= max_bits
        one.append(point[at[near]])
        other.append(point[at[near] + step])
    for start, size in zip(starts[sizes > SMALL_SHARD], sizes[sizes > SMALL_SHARD]):
        links = np.array(close_links(point[start:start + size], max_bits), dtype=np.uint64).reshape(-1, 2)
        one.append(links[:, 0])
        other.append(links[:, 1])
    a, b = (np.concatenate(side).view(np.int64) if side else np.empty(0, np.int64) for side in (one, other))
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def fingerprint_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b), a < b, that connect all fingerprints at most ``max_bits`` apart.

    ``points`` has one row per distinct fingerprint in column ``point``. Within a crowd of close
    fingerprints only a spanning forest is returned: it connects the same points.
    """
    blocks = max_bits + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    pairs = [int(np.uint64(one | other).astype(np.int64)) for one, other in combinations(masks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("point").bitwiseAND(F.lit(mask))) for k, mask in enumerate(pairs)])
    sharded = points.select("point", F.explode(keys).alias("shard"))
    return (sharded.repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(_shard_links(max_bits), "a long, b long").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Rounds of linking each node's neighbours to its smallest neighbour, first the larger ones, then
    the smaller ones, until nothing changes. Each round is written to the checkpoint folder.
    """
    edges = materialise(links.where("a <> b").selectExpr("greatest(a, b) AS v", "least(a, b) AS u").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.selectExpr("u AS v", "v AS u"))
        least = both.groupBy("v").agg(F.min("u").alias("m")).selectExpr("v", "least(v, m) AS m")
        large = both.where("u > v").join(least, "v").selectExpr("u AS v", "m AS u").where("v <> u").distinct()
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(low, "v").selectExpr("explode(array(struct(v, m AS u), struct(u AS v, m AS u))) AS e")
                 .selectExpr("e.v", "e.u").where("v <> u").distinct())
        edges = materialise(small, "links")
    return edges.selectExpr("v AS node", "u AS root").unionByName(edges.selectExpr("u AS node", "u AS root").distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, point (fingerprint), component_id, keeper.

    ``component_id`` is the smallest document id reachable over links of at most ``max_bits``
    differing bits, the row itself included. Null or wordless texts have fingerprint 0 and link like
    any other. Rows without an id belong to their group, but name it only if no row has an id (then
    the group id is null). ``keeper`` is true for the rows that stand for the group: those with its
    smallest id, or of several texts under that id the one with the smallest ``text_key``.
    """
    rows = with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "point",
                            shingle_words=shingle_words)
    rows = materialise(rows.select("doc_id", text_key(F.col("text")).alias("text_key"), "point"), "fingerprints")
    points = materialise(rows.groupBy("point").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")), "points")
    linked = connected_components(fingerprint_links(points.select("point"), max_bits))
    grouped = (points.join(linked, points.point == linked.node, "left")
               .select("point", "first", F.coalesce("root", "point").alias("root")))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("lead"))
    leads = grouped.select("point", "root").join(firsts, "root").select("point", "lead")
    return rows.join(leads, "point").select(
        "doc_id", "text_key", "point", F.col("lead.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("lead.doc_id")) & (F.col("text_key") == F.col("lead.text_key"))).alias("keeper"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` (with doc_id and text) without near-duplicates: one row of each group stays."""
    keepers = (near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits).where("keeper")
               .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    keyed = docs.withColumn("_text_key", text_key(F.col("text")))
    kept = keyed.join(keepers, (keyed._text_key == keepers._key) & keyed.doc_id.eqNullSafe(keepers._id), "left_semi")
    copies = F.row_number().over(Window.partitionBy("_text_key", "doc_id").orderBy(F.lit(0)))
    return kept.withColumn("_copy", copies).where("_copy = 1").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")
