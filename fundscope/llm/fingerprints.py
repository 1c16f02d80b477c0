"""Document fingerprints from improbable features, which stay alike when parts of a text change.

Every run of 16 bytes is a possible feature. How evenly it mixes its bytes, its entropy, is counted over the
whole corpus; the rarer an entropy, the more telling a feature that has it. Of each 32 successive features
the rarest is chosen, and those chosen by many such groups go into the fingerprint: a chain of Bloom filters,
a new one after every 160 features. Two fingerprints are compared by the bits that their filters share
beyond what chance explains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BYTES = 16
GROUP = 32
LEAST_CHOSEN = 8
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 160, 5
LEVELS = 1024
# Features with less than this share of the highest entropy (runs of one character, rulers) tell nothing.
LEAST_EVEN = 0.4
# Texts are cut into sections of this size, so that memory doesn't grow with the longest text.
SECTION_BYTES = 1 << 18
CHANCE_DEVIATIONS = 3.0

_counts = np.arange(FEATURE_BYTES + 1, dtype=np.float64)
_spread = _counts * np.log2(np.maximum(_counts, 1))
# What the last of k equal bytes takes from a feature's entropy, in thousandths of a bit times its length.
_STEP = np.r_[0, np.rint(1000 * np.diff(_spread))].astype(np.int64)
_GREATEST = 1000 * FEATURE_BYTES * np.log2(FEATURE_BYTES)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of the bytes in each run of ``FEATURE_BYTES``, in ``LEVELS`` steps."""
    ahead = np.ones(len(data), np.uint8)
    behind = np.ones(len(data), np.uint8)
    for distance in range(1, FEATURE_BYTES):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        ahead[:-distance] += same
        behind[distance:] += same
    first = _STEP[[np.count_nonzero(data[:k + 1] == data[k]) for k in range(FEATURE_BYTES)]].sum()
    moved = np.cumsum(_STEP[behind[FEATURE_BYTES:]] - _STEP[ahead[:-FEATURE_BYTES]])
    return ((1 - np.r_[first, first + moved] / _GREATEST) * (LEVELS - 1)).astype(np.int64)


class Sections:
    """Texts end to end, in sections with a gap after each, so that no group of features spans two."""

    def __init__(self, texts: list[bytes]):
        parts = [(k, text[at:at + SECTION_BYTES]) for k, text in enumerate(texts) for at in range(0, len(text), SECTION_BYTES)]
        padded = [part.ljust(FEATURE_BYTES, b"\0") for _, part in parts]
        self.text = np.array([k for k, _ in parts], dtype=np.int64)
        sizes = np.array([len(part) for part in padded], dtype=np.int64)
        self.features = sizes - FEATURE_BYTES + 1
        self.starts = np.cumsum(sizes + GROUP) - sizes - GROUP
        self.data = np.frombuffer(b"".join(part + bytes(GROUP) for part in padded), np.uint8)

    def places(self, counts: np.ndarray) -> np.ndarray:
        """The first ``counts`` places of each section."""
        return np.repeat(self.starts - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())


def chosen_features(sections: Sections, rarity: np.ndarray) -> list[np.ndarray]:
    """Places of the features that each section gives to its text's fingerprint."""
    places = sections.places(sections.features)
    order = np.full(len(sections.data), np.iinfo(np.int64).max)
    order[places] = rarity[entropy_levels(sections.data)[places]] << 40 | places
    reach = 1
    while reach < GROUP:
        order[:-reach] = np.minimum(order[:-reach], order[reach:])
        reach *= 2
    groups = sections.places(np.maximum(sections.features - GROUP + 1, 1))
    chosen = np.bincount(order[groups] & (1 << 40) - 1, minlength=len(sections.data))
    needed = np.minimum(np.maximum.reduceat(chosen, sections.starts), LEAST_CHOSEN)
    found = places[chosen[places] >= np.repeat(needed, sections.features)]
    return np.split(found, np.searchsorted(found, sections.starts[1:]))


def bloom_chain(hashes: np.ndarray) -> bytes:
    """The features' hashes, each once and in order, in a chain of filters."""
    hashes = hashes[np.sort(np.unique(hashes, return_index=True)[1])]
    bits = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), dtype=bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for k in range(BITS_PER_FEATURE):
        bits[row, hashes >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)] = True
    return np.packbits(bits, axis=1).tobytes()


def fingerprints(texts: list[bytes], rarity: np.ndarray) -> list[bytes]:
    """Fingerprint of each UTF-8 text; an empty text has an empty one."""
    sections = Sections(texts)
    hashes: list[list[int]] = [[] for _ in texts]
    if len(sections.text):
        raw = sections.data.tobytes()
        for text, places in zip(sections.text, chosen_features(sections, rarity)):
            hashes[text] += [xxhash.xxh3_64_intdigest(raw[p:p + FEATURE_BYTES]) for p in places.tolist()]
    return [bloom_chain(np.array(found, dtype=np.uint64)) for found in hashes]


def _portions(texts: list[bytes]) -> Iterator[list[bytes]]:
    portion, held = [], 0
    for text in texts:
        portion.append(text)
        held += len(text)
        if held >= SECTION_BYTES:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion


def entropy_rarity(docs: DataFrame, text: str = "text") -> list[int]:
    """Rank of each entropy level, rarest first, by how many features of all texts have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for portion in _portions([value or b"" for value in batch.column(0).to_pylist()]):
                sections = Sections(portion)
                if len(sections.text):
                    held += np.bincount(entropy_levels(sections.data)[sections.places(sections.features)], minlength=LEVELS)
        level = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(held[level])], ["level", "features"])

    rows = docs.select(F.col(text).cast("binary")).mapInArrow(count, "level bigint, features bigint").groupBy("level").agg(F.sum("features").alias("features")).collect()
    held = np.zeros(LEVELS, np.int64)
    for row in rows:
        held[row.level] = row.features
    held[:int(LEAST_EVEN * LEVELS)] = np.iinfo(np.int64).max
    return np.argsort(np.argsort(held, kind="stable")).tolist()


def with_fingerprints(docs: DataFrame, texts: dict[str, str], rarity: list[int]) -> DataFrame:
    """Adds a binary fingerprint for each text column: ``texts`` maps the new names to the columns.

    Equal texts have equal fingerprints. Null and empty texts have an empty one; a text shorter than a
    feature counts as one feature. ``rarity`` is from ``entropy_rarity``; only fingerprints made with the
    same one can be compared.
    """
    @F.pandas_udf("binary")
    def digest(column: pd.Series) -> pd.Series:
        ranks = np.array(rarity, dtype=np.int64)
        return pd.Series([found for portion in _portions([value or b"" for value in column]) for found in fingerprints(portion, ranks)], dtype=object)

    return docs.withColumns({name: digest(F.col(text).cast("binary")) for name, text in texts.items()})


def chain_likeness(one: bytes, other: bytes) -> float:
    """Mean over the shorter chain's filters of the best overlap with a filter of the longer one, by bits set."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    few, many = (np.unpackbits(np.frombuffer(chain, np.uint8).reshape(-1, FILTER_BITS // 8), axis=1).astype(np.float32)
                 for chain in sorted((one, other), key=lambda chain: (len(chain), chain)))
    size, sizes = few.sum(axis=1), many.sum(axis=1)
    best = np.zeros(len(few))
    for at in range(0, len(many), 256):
        common, least = few @ many[at:at + 256].T, np.minimum(size[:, None], sizes[at:at + 256])
        expected = size[:, None] * sizes[at:at + 256] / FILTER_BITS
        chance = np.minimum(expected + CHANCE_DEVIATIONS * np.sqrt(expected), least - 0.5)
        best = np.maximum(best, ((common - chance) / (least - chance)).max(axis=1))
    return float((best * size).sum() / size.sum())


def likeness(one: str, other: str) -> Column:
    """How alike two fingerprints are, from 0 (no more shared than by chance) to 1; a null one counts as empty."""
    @F.pandas_udf("double")
    def compare(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([chain_likeness(a or b"", b or b"") for a, b in zip(ones, others)], dtype="float64")

    return compare(F.col(one), F.col(other))
