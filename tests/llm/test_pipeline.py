"""End-to-end pipeline tests on a corpus with injected defects. The insults are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farehouse.llm.frames import materialize_and_free_shuffle
from tests.llm.made_up import make_documents_df, generate_text, with_conflicting_columns

SHARED_PASSAGE = generate_text(70, 1000)
CLEAN_DOCS = {doc_id: generate_text(120, doc_id) for doc_id in range(60)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(120, doc_id)} you stupid idiot"
    for doc_id in range(100, 120)
}
NO_LANGUAGE_DOCS = {200: None, 201: "", 202: "404 - 500"}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[2] + " one more line"}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{generate_text(150, doc_id)}{doc_id}{SHARED_PASSAGE}{doc_id % 2}"
    for doc_id in (400, 401)
}


def write_snapshot(spark, snapshot_dir, texts):
    ids = [*texts, *list(texts)[:1]]
    docs_df = make_documents_df(
        spark,
        [texts[doc_id] for doc_id in ids],
        ids,
        lang=["la"] * len(ids),
        source=[None] * len(ids),
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    with_conflicting_columns(docs_df).write.parquet(f"{snapshot_dir}/documents.parquet")
    label_rows = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts if doc_id % 4]
    spark.createDataFrame(label_rows, "doc_id long, toxic int").write.parquet(
        f"{snapshot_dir}/labels.parquet"
    )
    return str(snapshot_dir)


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    snapshot_dir = write_snapshot(
        spark,
        tmp_path,
        texts := CLEAN_DOCS
        | TOXIC_DOCS
        | NO_LANGUAGE_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS,
    )
    source_df = docs_df = spark.read.parquet(f"{snapshot_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_dropped in zip(
        filter_stages, (TOXIC_DOCS, NO_LANGUAGE_DOCS, DUPLICATE_DOCS, {}), strict=True
    ):
        docs_df = materialize_and_free_shuffle(stage(spark, docs_df, snapshot_dir))
        remaining_texts = {row.doc_id: row.text for row in docs_df.collect()}
        assert (
            docs_df.dtypes == source_df.dtypes
            and texts.keys() - remaining_texts.keys() == expected_dropped.keys()
        )
        texts = remaining_texts
    assert texts == CLEAN_DOCS | {
        doc_id: text.replace(SHARED_PASSAGE, "")
        for doc_id, text in SHARED_PASSAGE_DOCS.items()
    }
    assert docs_df.filter("n_chars = length(text)").count() == len(texts)
    assert sorted(
        row.doc_id for row in pack_stage(spark, docs_df, snapshot_dir).collect()
    ) == sorted(texts)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_snapshot(spark, tmp_path, {})).collect() == []
    )


@pytest.mark.parametrize("lang", [None, "en"])
def test_language_filter_keeps_prose_with_or_without_labels(spark, lang):
    docs_df = make_documents_df(spark, ["some prose", "42"], lang=[lang] * 2)
    assert [
        row.text
        for row in corpus_pipeline.drop_unknown_languages(spark, docs_df, "").collect()
    ] == ["some prose"]
