"""Packing of documents into fixed windows of tokens, related documents together.

Each task cuts its input into shards of bounded size, in storage order, so no text is shuffled. A
shard gets a BM25 inverted index over its documents' tokens. The first unused document seeds a window;
the unused documents that score best against it fill the window. Where a document doesn't fit it is cut,
and its rest seeds the next window. All windows are full but a task's last, which is cut into windows
whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.shared import read_table

WINDOW = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_DOCUMENTS = 1024
SHARD_TOKENS = 4_000_000
CACHED_WORDS = 800_000
BM25_K1, BM25_B = 1.2, 0.75

_SEPARATOR = "|"
_tokenizers: dict[str, "WordTokenizer"] = {}


class WordTokenizer:
    """Token ids of texts by a tokenizer that never joins text across white space.

    The ids of a word between white space don't depend on its neighbours, so they are kept: a task
    encodes each frequent word once. At most ``CACHED_WORDS`` words are kept.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.separator = self._ids([_SEPARATOR])[0]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.encoder.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, new: list[bytes]) -> dict[bytes, bytes]:
        """Ids of many words at once: in one text, with a separator that none of them holds."""
        plain = [w for w in new if _SEPARATOR.encode() not in w and len(w) < 1000]
        chosen = set(plain)
        found = {}
        for at in range(0, len(plain), 256):
            part = plain[at:at + 256]
            ids = np.array(self._ids([f" {_SEPARATOR} ".join(w.decode() for w in part)])[0], dtype="<u4")
            cuts = np.flatnonzero(ids == self.separator[0])
            if len(cuts) != len(part) - 1 or len(self.separator) != 1:
                chosen.difference_update(part)
                continue
            found.update(zip(part, (ids[a:b].tobytes() for a, b in zip(np.r_[0, cuts + 1], np.r_[cuts, len(ids)]))))
        rest = [w for w in new if w not in chosen]
        found.update((w, np.array(ids, "<u4").tobytes()) for w, ids in zip(rest, self._ids([w.decode() for w in rest])))
        return found

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        split = [text.split() for text in texts]
        new = list({word for words in split for word in words if word not in self.known})
        fresh = self._encode_words(new) if new else {}
        if len(self.known) + len(fresh) <= CACHED_WORDS:
            self.known.update(fresh)
            fresh = self.known
            return [np.frombuffer(b"".join([fresh[w] for w in words]), "<u4") for words in split]
        known = self.known
        return [np.frombuffer(b"".join([known.get(w) or fresh.get(w, b"") for w in words]), "<u4") for words in split]


def tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


class Bm25Index:
    """Inverted index from token id to the shard's documents that hold it, with BM25 weights."""

    def __init__(self, documents: list[np.ndarray]):
        terms, counts = zip(*(np.unique(ids, return_counts=True) for ids in documents))
        lengths = np.array([len(ids) for ids in documents], dtype=np.float32)
        owner = np.repeat(np.arange(len(documents), dtype=np.int32), [len(t) for t in terms])
        term, count = np.concatenate(terms), np.concatenate(counts).astype(np.float32)
        order = np.argsort(term, kind="stable")
        term, self.owner, count = term[order], owner[order], count[order]
        self.ids, starts, held = np.unique(term, return_index=True, return_counts=True)
        self.bounds = np.r_[starts, len(term)]
        rarity = np.log((len(documents) - held + 0.5) / (held + 0.5))
        scale = BM25_K1 * (1 - BM25_B + BM25_B * lengths[self.owner] / lengths.mean())
        self.weight = np.repeat(rarity, held) * count * (BM25_K1 + 1) / (count + scale)
        self.telling = rarity > 0  # a token that half of the documents hold tells nothing
        self.terms, self.size = terms, len(documents)

    def scores(self, document: int) -> np.ndarray:
        at = np.searchsorted(self.ids, self.terms[document])
        at = at[self.telling[at]]
        first, held = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
        postings = np.repeat(first - np.r_[0, np.cumsum(held)[:-1]], held) + np.arange(held.sum()) if len(at) else at
        return np.bincount(self.owner[postings], self.weight[postings], self.size)


def reading_order(documents: list[np.ndarray], room: int, window: int = WINDOW) -> list[int]:
    """Order in which a shard's documents are laid into windows; ``room`` is free in the open window."""
    index, unused, order = Bm25Index(documents), np.ones(len(documents), dtype=bool), []
    lengths = np.array([len(ids) for ids in documents])
    seed = 0
    while len(order) < len(documents):
        if not unused[seed]:  # the document that was cut: its neighbours fill its last window
            scores = np.where(unused, index.scores(seed), -np.inf)
            ranked = np.argsort(-scores, kind="stable")[:int(unused.sum())]
        else:
            ranked = np.array([seed])
        ends = np.cumsum(lengths[ranked])
        taken = ranked[:int(np.searchsorted(ends, room)) + 1]
        order += taken.tolist()
        unused[taken] = False
        left = room - int(lengths[taken].sum())
        room = left if left > 0 else window - (-left) % window
        if left > 0:
            seed = int(taken[0])
        elif left % window:
            seed = int(taken[-1])
        else:
            seed = int(np.argmax(unused))
    return order


def _lengths_without_padding(total: int) -> list[int]:
    return [1 << k for k in reversed(range(total.bit_length())) if total >> k & 1]


class _Windows:
    """Lays documents end to end and cuts them at window bounds."""

    def __init__(self, first_sequence: int, window: int, with_ids: bool):
        self.sequence, self.window, self.with_ids = first_sequence, window, with_ids
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            length = min(len(ids) - start, self.window - self.filled)
            self.open.append((doc_id, start, ids[start:start + length], len(ids)))
            self.filled += length
            start += length
            if self.filled == self.window:
                yield from self.close([self.window])

    def close(self, lengths: list[int]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in self.open:
            while len(ids):
                part = ids[:lengths[0] - offset]
                raw = part.astype("<u4").tobytes()
                row = (doc_id, start, len(part), zlib.crc32(raw), total, self.sequence, offset)
                yield (*row, raw) if self.with_ids else row
                start, offset, ids = start + len(part), offset + len(part), ids[len(part):]
                if offset == lengths[0]:
                    self.sequence, offset, lengths = self.sequence + 1, 0, lengths[1:]
        self.open, self.filled = [], 0


PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                   window: int = WINDOW, end_id: int = END_OF_DOCUMENT, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a window.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone. ``start`` is
    the piece's place in its document, ``offset`` its place in sequence ``sequence_id``. Each id lies
    in exactly one piece. ``with_ids`` adds the piece's ids as little-endian 32-bit numbers (``ids``).
    Repeated rows are packed as often as they occur; an empty table gives no piece.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, {PIECE}" + ", ids binary" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        windows = _Windows(TaskContext.get().partitionId() << 40, window, with_ids)
        keys, shard, held = [], [], 0
        arrow_types = None

        def rows_of(keys, shard):
            for at in reading_order(shard, window - windows.filled, window):
                yield from windows.add(keys[at], shard[at])

        def batch_of(rows):
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow_types)], names)

        for batch in batches:
            arrow_types = arrow_types or [batch.schema.field(0).type, *[pa.int64()] * 6, *[pa.binary()] * with_ids]
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [value or b"" for value in part.column(1).to_pylist()]
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    keys.append(key)
                    shard.append(np.append(ids, np.uint32(end_id)))
                    held += len(ids) + 1
                    if len(shard) >= SHARD_DOCUMENTS or held >= SHARD_TOKENS:
                        yield batch_of(rows_of(keys, shard))
                        keys, shard, held = [], [], 0
        if shard:
            yield batch_of(rows_of(keys, shard))
        if windows.open:
            yield batch_of(windows.close(_lengths_without_padding(windows.filled)))

    return docs.select(F.col(doc_id), F.col(text).cast("binary")).mapInArrow(pack, schema)


def tokenizer_file() -> str:
    """The tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens; one row per piece, with a checksum of its ids."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(), with_ids=False)
