"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, data_dir)`` and processes the full text without truncation. All stages except the
last preserve the input columns, regardless of their names, and nulls in unused columns pass through.
Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import filesystem
from tarmac.llm import queries
from tarmac.llm.decontamination import decontaminate
from tarmac.llm.line_dedup import dedup_lines
from tarmac.llm.relations import materialise
from tarmac.llm.simhash import drop_near_duplicates
from tarmac.llm.text import is_blank
from tarmac.sources.dataset import read_table


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, using a model trained on the labels table.

    Null text is scored as empty text, a null language is a separate group, and duplicate rows get the same result.
    """
    return queries.toxicity_model(spark, data_dir).drop_toxic(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate lines within edit distance 1. Recompute n_chars for modified documents and drop those left blank.

    Null and empty texts are unchanged. Null ids sort last, and rows with the same id and text count as one document.
    """
    metadata = F.struct("*").withField("text", F.lit(""))
    deduped_df = dedup_lines(docs.select("doc_id", "text", metadata.alias("row")))
    is_modified = F.col("n_exact") + F.col("n_near") > 0
    row = F.col("row")
    text = F.col("text")
    n_chars = F.when(is_modified, F.length(text)).otherwise(row["n_chars"])
    updated_row = row.withField("text", text).withField("n_chars", n_chars)
    return (
        deduped_df.filter(~is_modified | ~is_blank(text))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4).

    Texts that are null or have no words form one cluster. Null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark table.

    Null and empty texts are kept. Each row is evaluated independently, even if its id is null or duplicated.
    """
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, then decode them to check that the round trip is lossless.

    Returns doc_id, token_ids, n_tokens and round_trip per row. token_ids is null for null text, empty for empty text.
    """
    return queries.with_round_trip_check(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("sentencepiece", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materialising each output in the shared work directory."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name)
    return docs


def run_resumable(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``folder`` so that an interrupted run can resume.

    Output is written to a staging path and renamed on completion. Completed stages are reused without
    validation, so use a new folder when the input changes.
    """
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        output_path = f"{folder}/{name}"
        if not filesystem.exists(spark, output_path):
            staging_path = (
                f"{folder}/_attempts/{filesystem.make_owned_folder_name(name)}"
            )
            stage(spark, docs, data_dir).write.parquet(staging_path)
            filesystem.rename(spark, staging_path, output_path)
        docs = spark.read.parquet(filesystem.escape_glob(output_path))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="the folder for each stage's result; give it again to resume a stopped run",
    )
    args = parser.parse_args()
    run_resumable(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.data,
        args.output,
    )
