import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import unigram
from tarmac.llm.relations import materialise
from tests.llm.corpus import documents, keeps_extra_columns, random_text, table

RNG = random.Random(0)
ITEM = random_text(RNG, 40)
ESSAY = random_text(RNG, 30_000)
CLEAN_DOCS = {doc_id: random_text(RNG, 60) for doc_id in range(200)}
# "grobnik" is a synthetic toxic word.
TOXIC_DOCS = {
    doc_id: f"{random_text(RNG, 30)} grobnik {random_text(RNG, 30)}"
    for doc_id in range(200, 260)
}
INJECTED_DOCS = {
    300: ESSAY,
    301: CLEAN_DOCS[0],
    302: f"{CLEAN_DOCS[1]}!\nits own line",
    303: f"a few more words {ESSAY}",
    304: f"{random_text(RNG, 50)} {ITEM}",
    305: None,
    306: "",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark,
        [
            *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(),
            (2, CLEAN_DOCS[2]),
            (None, "a text without an id"),
        ],
    )
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs.dtypes
    remaining_ids = {*CLEAN_DOCS, *TOXIC_DOCS, *INJECTED_DOCS, None}
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder), name)
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes and keeps_extra_columns(rows)
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        removed_ids[name], remaining_ids = remaining_ids - {
            row.doc_id for row in rows
        }, {row.doc_id for row in rows}
    assert removed_ids == {
        "toxicity": set(TOXIC_DOCS),
        "line_dedup": {301},
        "simhash_near_dedup": {303, 306},
        "benchmark_decontamination": {304},
    }


def test_pipeline_token_ids_decode_to_cleaned_text(spark, folder):
    result = corpus_pipeline.run(spark, folder).toArrow()
    texts = (
        unigram.load_model()
        .decode(pa.concat_arrays(result["token_ids"].chunks))
        .to_pylist()
    )
    expected = CLEAN_DOCS | {
        300: ESSAY,
        302: "its own line",
        305: None,
        None: "a text without an id",
    }
    assert (
        len(texts) == len(expected)
        and dict(zip(result["doc_id"].to_pylist(), texts)) == expected
    )


def test_pipeline_resumes_from_failed_stage(spark, folder, tmp_path, monkeypatch):
    started_stages = []

    def make_filter_stage(name, drop_condition):
        return name, lambda _, docs, __: started_stages.append(name) or docs.filter(
            ~drop_condition
        )

    doc_id = F.col("doc_id")
    failing_condition = F.when(doc_id == 7, F.raise_error("stopped")).otherwise(
        doc_id > 9
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_filter_stage("low", doc_id < 5),
            make_filter_stage("high", failing_condition),
        ],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumable(spark, folder, str(tmp_path))
    corpus_pipeline.STAGES[1] = make_filter_stage("high", doc_id > 9)
    result = corpus_pipeline.run_resumable(spark, folder, str(tmp_path))
    assert started_stages == ["low", "high", "high"]
    assert sorted(row.doc_id for row in result.collect()) == [5, 6, 7, 8, 9]


def test_all_stages_handle_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
