import math
import random
from collections import Counter

import numpy as np
import xxhash

from fundscope.llm import fingerprints as fp

RARITY = np.random.default_rng(4).permutation(fp.LEVELS)


def plain_level(run):
    bits = sum(-c / len(run) * math.log2(c / len(run)) for c in Counter(run).values())
    return bits / math.log2(len(run)) * (fp.LEVELS - 1)


def plain_fingerprint(text, rarity):
    """One text at a time, feature by feature."""
    text = text.ljust(fp.FEATURE_BYTES, b"\0")
    runs = [text[k:k + fp.FEATURE_BYTES] for k in range(len(text) - fp.FEATURE_BYTES + 1)]
    levels = fp.entropy_levels(np.frombuffer(text + bytes(fp.GROUP), np.uint8))[:len(runs)]
    rank = [rarity[level] for level in levels]
    chosen = Counter(min(range(k, min(k + fp.GROUP, len(runs))), key=lambda p: (rank[p], p)) for k in range(max(len(runs) - fp.GROUP + 1, 1)))
    needed = min(fp.LEAST_CHOSEN, max(chosen.values()))
    features = list(dict.fromkeys(runs[p] for p in sorted(chosen) if chosen[p] >= needed))
    chain = b""
    for at in range(0, len(features), fp.FILTER_FEATURES):
        bits = [0] * fp.FILTER_BITS
        for feature in features[at:at + fp.FILTER_FEATURES]:
            digest = xxhash.xxh3_64_intdigest(feature)
            for k in range(fp.BITS_PER_FEATURE):
                bits[digest >> 11 * k & 2047] = 1
        chain += np.packbits(bits).tobytes()
    return chain


def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]
    some = [" ".join(rng.choices(words, k=n)).encode() for n in (1, 3, 12, 40, 200, 3000)]
    return some + [b"a", b"x" * 500, "Ünïcödé ÀÉ ".encode() * 30, bytes(40)]


def test_levels_are_entropies():
    data = texts()[4]
    got = fp.entropy_levels(np.frombuffer(data, np.uint8))
    want = [plain_level(data[k:k + fp.FEATURE_BYTES]) for k in range(len(data) - fp.FEATURE_BYTES + 1)]
    assert np.abs(got - want).max() <= 1.1


def test_equals_plain_fingerprint_beside_any_other_texts():
    some = texts()
    assert fp.fingerprints([b"", *some, b""], RARITY) == [b"", *[plain_fingerprint(text, RARITY) for text in some], b""]


def test_long_texts_are_read_to_their_end(monkeypatch):
    monkeypatch.setattr(fp, "SECTION_BYTES", 4096)
    long = texts()[5]
    one, other = fp.fingerprints([long, long[:-600] + texts()[4][:600]], RARITY)
    assert one != other and fp.chain_likeness(one, other) > 0.8


def test_likeness_follows_the_shared_part():
    rng = random.Random(5)
    one, other = ("".join(rng.choices("abcdefghijklmnopqrst ", k=20_000)).encode() for _ in range(2))
    chains = fp.fingerprints([one, one[:10_000] + other[:10_000], other], RARITY)
    assert fp.chain_likeness(chains[0], chains[0]) == 1
    assert 0.4 < fp.chain_likeness(chains[0], chains[1]) < 0.6
    assert fp.chain_likeness(chains[0], chains[2]) < 0.02
    assert fp.chain_likeness(b"", b"") == 1 and fp.chain_likeness(b"", chains[0]) == 0


def test_table_with_odd_rows(spark, documents):
    some = [t.decode() for t in texts()]
    rows = [*enumerate(some), (50, None), (51, ""), (52, some[3]), (None, some[3])]
    docs = documents(rows).repartition(3)
    rarity = fp.entropy_rarity(docs)
    assert sorted(rarity) == list(range(fp.LEVELS))
    got = {r.doc_id: r for r in fp.with_fingerprints(docs, {"print": "text"}, rarity).withColumn("near", fp.likeness("print", "print")).collect()}
    assert bytes(got[3]["print"]) == bytes(got[52]["print"]) == bytes(got[None]["print"]) != b""
    assert bytes(got[50]["print"]) == bytes(got[51]["print"]) == b"" and {r.near for r in got.values()} == {1.0}
    assert fp.with_fingerprints(documents([]), {"print": "text"}, fp.entropy_rarity(documents([]))).count() == 0
