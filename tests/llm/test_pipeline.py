"""Each stage of the corpus pipeline, on small tables made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, 0 if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture()
def folder(spark, scratch):
    """A folder of tables: 200 labelled documents, every other one junk, and one benchmark item."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts = [" ".join(word() for _ in range(60)) + (" ### $$$ %%%" * 9 if i % 2 else ".") for i in range(200)]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_good_documents_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert ids(kept) == list(range(0, 200, 2)) and kept.columns == docs.columns
    assert corpus_pipeline.keep_good(spark, docs.limit(0), folder).count() == 0


def test_without_labels_every_document_stays(spark, scratch):
    docs = documents(spark, ["a", None, "a"])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert ids(corpus_pipeline.keep_good(spark, docs, scratch)) == [0, 1, 2]


def test_one_of_each_copy_stays(spark, folder):
    docs = documents(spark, ["zz yy xx ww vv", PASSAGE, PASSAGE, None, "", PASSAGE.upper()])
    docs = docs.union(spark.createDataFrame([(None, PASSAGE, None, 1)], SCHEMA))
    assert ids(corpus_pipeline.keep_one_of_each(spark, docs, folder)) == [0, 1, 3, None]


def test_benchmark_text_goes(spark, folder):
    docs = documents(spark, ["so: " + PASSAGE.title() + "!", PASSAGE[:30], None, ""])
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == [1, 2, 3]


def test_personal_data_is_replaced(spark, folder):
    docs = documents(spark, ["mail jo@mail.example", "nothing", None])
    got = {r.doc_id: r for r in corpus_pipeline.replace_personal_data(spark, docs, folder).collect()}
    assert "jo@" not in got[0].text and len(got[0].text) == 20 and (got[1].text, got[1].n_chars, got[2].text) == ("nothing", 7, None)


def test_tokens(spark, folder):
    got = {r.doc_id: r for r in corpus_pipeline.tokenise(spark, documents(spark, ["a b", None, ""]), folder).collect()}
    assert [got[i].n_tokens for i in range(3)] == [2, 0, 0] and len(got[0].token_ids) == 2


def test_stages_in_a_row(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert ids(result) == list(range(0, 200, 2)) and "token_ids" in result.columns
