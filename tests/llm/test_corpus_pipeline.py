import os
import random

import corpus_pipeline


def test_stages_in_order(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    text = lambda n: "\n".join(" ".join(rng.choice(words) for _ in range(12)) for _ in range(n))
    passage = text(6).replace("\n", " ")
    rows = [(i, text(15)) for i in range(40)]
    rows += [(100, rows[1][1] + " tail"), (101, rows[2][1]), (102, "too short"), (103, None), (104, text(10) + " é" + passage), (105, text(10) + " ü" + passage)]
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        out = os.path.join(folder, name)
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            left.append({r.doc_id: r.text for r in docs.collect()})
    everyone = set(range(40)) | {104, 105}
    assert left[0].keys() == everyone | {100, 101}
    assert left[1].keys() == everyone | {100} and len(left[1][100]) < 200  # only its changed last line is left of the copy
    assert left[2].keys() >= everyone and left[3].keys() >= everyone
    assert passage in left[3][104] and passage[10:-10] not in left[3][105]
    assert all(left[3][i] == t for i, t in rows[:40])
    assert {r.doc_id for r in docs.collect()} == left[3].keys()
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == left[3].keys()
