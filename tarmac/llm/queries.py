"""Named queries that apply the corpus operators to the tables in a data folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import unigram
from tarmac.llm.decontamination import build_contamination_report
from tarmac.llm.language_id import fit_language_model
from tarmac.llm.licence_templates import LICENCE_NAMES, TEMPLATES
from tarmac.llm.licences import scan_licences
from tarmac.llm.line_dedup import dedup_lines
from tarmac.llm.sampling import is_held_out
from tarmac.llm.simhash import find_near_duplicate_groups
from tarmac.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, fit_toxicity_model
from tarmac.sources.dataset import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit and calibrate the toxicity model on the labels that are not held out."""
    return fit_toxicity_model(
        documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it is rejected at its language's threshold."""
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    screened = toxicity_model(spark, data_dir).screen(documents(spark, data_dir))
    return screened.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = documents(spark, data_dir)
    predictions = fit_language_model(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each text that are within one edit of an earlier line in the corpus."""
    return dedup_lines(documents(spark, data_dir).select("doc_id", "text"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component (Hamming distance <= 4)."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items they match."""
    report = build_contamination_report(
        documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_hit").cast("long"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 13)
), probes AS (
    SELECT id, start, run[:n] AS run FROM runs, (SELECT DISTINCT len(run) AS n FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, item_id, unnest(range(start, start + len(run))) AS hit FROM probes JOIN windows USING (run)
), totals AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def with_round_trip_check(docs: DataFrame) -> DataFrame:
    """Return each document's doc_id, token_ids and n_tokens, and whether decoding the ids restores its text."""
    encoded = unigram.encode_and_check(docs, unigram.load_model())
    n_tokens = F.zeroifnull(F.array_size("token_ids"))
    return encoded.select(
        "doc_id", "token_ids", n_tokens.alias("n_tokens"), "round_trip"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return with_round_trip_check(documents(spark, data_dir))


def licence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names one of the three most common licences, and list all licences found in it."""
    base_template_ids = [TEMPLATES.index(template) for template in LICENCE_NAMES]
    return (
        scan_licences(documents(spark, data_dir))
        .withColumn(
            "base",
            F.filter(
                "matches", lambda match: match["template"].isin(base_template_ids)
            ),
        )
        .select(
            "doc_id",
            F.col("n_words").cast("long"),
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").cast("long").alias("first_word"),
            F.array_max("base.word").cast("long").alias("last_word"),
            _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
            _join_sorted_distinct(F.col("matches.label")).alias("labels"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
