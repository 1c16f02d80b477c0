import math
import random

from pyspark.sql import functions as F

from fundscope.llm import quality_classifier as qc


def labels(spark, good):
    return spark.createDataFrame(list(good.items()), "doc_id long, good boolean")


def test_held_out_documents_are_told_apart(documents):
    rng = random.Random(16)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(800)]
    rows, good = [], {}
    for k in range(900):
        text = [rng.choice(words) for _ in range(60)]
        good[k] = k % 3 > 0
        if not good[k]:
            text[rng.randrange(60)] = rng.choice(["vile", "awful"])
        rows.append((k, " ".join(text), f"host{k % 7}"))
    rows += [(1000, None), (1001, ""), (1002, words[0] * 50_000), (1003, rows[1][1], None), (1003, rows[1][1], None)]
    docs = documents(rows).withColumn("good", F.lit(1)).withColumn("score", F.lit("extra")).withColumn("host", F.lit(1))
    got = qc.classify(docs, labels(docs.sparkSession, {k: good[k] for k in range(600)})).collect()
    assert len(got) == len(rows)
    unseen = [r for r in got if 600 <= r.doc_id < 900]
    assert sum(r.kept == good[r.doc_id] for r in unseen) > 0.93 * len(unseen)


def plain_site_shares(own):
    """Site share of each document (host, path, own) from the others of its path, by the moments of all shares."""
    paths, hosts = {}, {}
    for host, path, value in own:
        for held, key in ((paths, (host, path)), (hosts, host)):
            n, good = held.get(key, (0, 0.0))
            held[key] = (n + 1, good + value)
    overall = (sum(v for *_, v in own) + 1) / (len(own) + 2)

    def strength(groups):
        extra = sum(n * (good / n - p) ** 2 - p * (1 - p) for n, good, p in groups)
        return min(max(sum(n * p * (1 - p) for n, _, p in groups) / extra, 1), qc.MAX_PRIOR) if extra > 0 else qc.MAX_PRIOR

    a = strength([(n, good, overall) for n, good in hosts.values()])
    host_share = lambda n, good: (good + a * overall) / (n + a)
    b = strength([(n, good, host_share(*hosts[host])) for (host, _), (n, good) in paths.items()])
    out = []
    for host, path, value in own:
        (n, good), (m, held) = paths[host, path], hosts[host]
        out.append((good - value + b * host_share(m - 1, held - value)) / (n - 1 + b))
    return out, overall


def test_equals_plain_computation_over_good_and_bad_sites(documents):
    rows = [(k, "same words", *site) for k, site in enumerate([("good", "a")] * 40 + [("good", "b")] * 3 + [("bad", "a")] * 30 + [("alone", "a")])]
    known = {k: site == "good" for k, _, site, _ in rows if k % 5}
    docs = documents([]).sparkSession.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = sorted(qc.classify(docs, labels(docs.sparkSession, known)).collect(), key=lambda r: r.doc_id)
    own = [(host, path, float(known[k]) if k in known else got[k].document_score) for k, _, host, path in rows]
    shares, overall = plain_site_shares(own)
    logit = lambda p: math.log(p / (1 - p))
    for row, share in zip(got, shares):
        share = min(max(share, 1e-6), 1 - 1e-6)
        score = 1 / (1 + math.exp(-logit(row.document_score) - qc.SITE_WEIGHT * (logit(share) - logit(overall))))
        assert abs(row.site_share - share) < 1e-5 and abs(row.score - score) < 1e-5
    assert got[0].score > got[-1].score > got[50].score  # the same text on a good, an unknown and a bad site


def test_no_documents_and_no_labels(documents):
    spark = documents([]).sparkSession
    assert qc.classify(documents([]), labels(spark, {})).count() == 0
    assert len({round(r.document_score, 9) for r in qc.classify(documents([(1, "a b"), (2, None)]), labels(spark, {})).collect()}) == 1
