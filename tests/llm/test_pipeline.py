"""The corpus pipeline from invented documents to ids."""

import os

import corpus_pipeline
from ledgerline.llm import pieces
from ledgerline.session import shared_dir


def test_pipeline(spark, tmp_path):
    prose = lambda i: " ".join(f"{w}{i * 131 + k}" for k, w in enumerate(["river", "stone", "lamp", "quiet", "north"] * 24))
    # made up for the test: an insult that the labels mark as toxic
    rows = [(i, prose(i) + (" you utter dimwit, go away." if i % 4 == 0 else " a calm evening."), "en", f"site{i % 2}", 0) for i in range(120)]
    rows += [(1000 + i, rows[4 * i + 1][1], "en", "site0", 0) for i in range(10)]
    rows += [(2000 + i, rows[4 * i + 1][1].replace("calm", "cool"), "en", "site1", 0) for i in range(10)]
    rows += [(3000, None, None, None, None), (3001, "", "en", "site0", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = []
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    clean = {i for i in range(120) if i % 4}
    toxic, exact, near, mixed, encoded = left
    assert toxic >= clean and not any(i < 120 for i in toxic - clean)
    assert exact & set(range(1000, 1010)) == set() and exact >= clean
    assert near & set(range(1000, 3000)) == set() and near >= clean
    assert encoded == mixed <= near and len(mixed) > len(near) / 2
    assert docs.where("NOT exact").isEmpty()
    texts = {(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tmp_path}/mixing").collect()}
    decoded = docs.select("doc_id", pieces.decoded(docs["ids"], pieces.model_file()).alias("text")).collect()
    assert {(r["doc_id"], r["text"]) for r in decoded} == texts


def test_stages_leave_no_tables_behind(spark, tmp_path):
    spark.createDataFrame([(i, f"text {i} of a few", "en", "s", 9) for i in range(9)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    before = set(os.listdir(shared_dir(spark)))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    made = {name.rsplit("-", 1)[0] for name in set(os.listdir(shared_dir(spark))) - before}
    assert made <= {f"pipeline-{name}" for name, _ in corpus_pipeline.STAGES} | {"digest-index"}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
