import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_others(spark, documents, tmp_path):
    rng = random.Random(21)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(6)) for _ in range(4000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item = prose(30)
    rows = [(k, prose(150)) for k in range(40)] + [(50, None), (51, "short"), (52, "again and again it " * 30)]
    rows += [(60 + k, rows[3][1]) for k in range(5)] + [(70, f"{prose(60)} {item} {prose(60)}"), (3, rows[3][1])]
    rows.append((80, f"{prose(60)} jane@mail.example.com {prose(60)}"))  # made-up address
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    clean = [*range(40), 80]
    assert kept[0] == sorted([*clean, 3, *range(60, 65), 70])
    assert kept[1] == sorted([*clean, 70])
    assert kept[2] == kept[3] == clean
    assert " [EMAIL] " in docs.where("doc_id = 80").first().text
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted({r.doc_id for r in packed.collect()}) == clean
