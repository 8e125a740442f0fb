"""The corpus pipeline as a whole, on tables with nulls, repeated rows, odd texts and extra columns."""

import corpus_pipeline
from pyspark.sql import functions as F


def write_tables(spark, folder, documents, labels, benchmark):
    for name, rows in (("documents", documents), ("labels", labels), ("benchmark", benchmark)):
        rows.write.parquet(f"{folder}/{name}.parquet")


def test_stages_on_made_up_documents(spark, scratch_dir):
    """Invented texts: line repeats, a near copy, a benchmark question, odd rows; no labels at all."""
    story = " ".join(f"word{i}" for i in range(200))
    question = " ".join(f"quiz{i}" for i in range(30))
    texts = {1: story, 2: f"{story} more", 3: f"{question}", 4: None, 5: "", 6: "a line of more than five words\nunique six",
             7: "A line of more  than five words\nunique seven ñ", 8: " \n\t"}
    rows = [(i, t, "en", "web", len(t or ""), "x") for i, t in texts.items()] + [(6, texts[6], "en", "web", 40, "x"), (None, "no id", None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, token string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([("q1", question), ("q2", None), (None, "")], "item_id string, text string")
    write_tables(spark, scratch_dir, documents, labels, benchmark)
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch_dir), name.replace(" ", "-"))
        assert docs.columns == documents.columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept[1].text == story and kept[2].text == ""  # its only line went, and it stands for all empty texts
    assert not {3, 4, 5} & kept.keys()
    assert kept[7].text == "unique seven ñ" and kept[7].n_chars == 14
    done = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert done == {i: r.text or "" for i, r in kept.items()}


def test_odd_and_empty_tables(spark, odd_dir, scratch_dir):
    got = corpus_pipeline.run(spark, odd_dir)
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert 0 < got.count() < documents.count()
    assert got.join(documents, got.doc_id.eqNullSafe(documents.doc_id), "left_anti").count() == 0
    tables = [spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0) for name in ("documents", "labels", "benchmark")]
    write_tables(spark, scratch_dir, *tables)
    assert corpus_pipeline.run(spark, scratch_dir).where(F.lit(True)).count() == 0
