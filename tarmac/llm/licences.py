"""Licence detection using a positional inverted index of rare words, built with DataFrame operations.

The index contains each template's words with the highest inverse document frequency (IDF) in the
corpus, plus the rarest word of every key phrase. When a document contains an indexed word, its postings
give candidate start positions for the template. Postings that agree on a start position are intersected,
and the template matches there if all of its key phrases match word for word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.licence_templates import TEMPLATES, LicenceTemplate
from tarmac.llm.relations import document_key, materialise
from tarmac.llm.text import words
from tarmac.runtime import create_summary_df


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    rare_words: int = 8,
    slack: int = 4,
    min_score: float = 0.4,
) -> DataFrame:
    """Return doc_id, n_words and the licence ``matches``, sorted by position, for each row of ``docs``.

    Each match contains ``word`` (the zero-based position of the first key phrase), the ``template`` index, its
    ``label`` and a ``score``: the IDF-weighted fraction of the template's postings found within ``slack``
    words of their expected position. The rarer half of each template's words is indexed, with a minimum of
    two and a maximum of ``rare_words``. Every occurrence is reported, even where templates overlap.

    Each row is scanned on its own full text, even if its id is null or duplicated. Null and empty texts have
    no words and no matches. IDF ties are broken in favour of the earlier word. Other columns are ignored, and
    empty input returns no rows.
    """
    tokenised = docs.select(
        "doc_id", document_key().alias("document"), words(F.col("text")).alias("words")
    )
    template_words = materialise(
        _tokenise_templates(docs.sparkSession, templates), "licence-words"
    )
    vocabulary = template_words.agg(F.array_join(F.collect_set("word"), " ")).first()[0]
    licence_words = F.array_intersect("words", F.split(F.lit(vocabulary), " ")).alias(
        "licence_words"
    )
    doc_stats = tokenised.select(
        "doc_id", "document", F.size("words").alias("n_words"), licence_words
    )
    doc_stats = materialise(doc_stats, "licence-census")

    index = materialise(
        _build_postings(template_words, doc_stats, rare_words), "licence-index"
    )
    matches = _intersect_postings(_lookup_postings(tokenised, index), slack).filter(
        F.col("score") >= min_score
    )
    sorted_matches = F.sort_array(
        F.collect_set(F.struct("word", "template", "label", "score"))
    )
    doc_matches = materialise(
        matches.groupBy("document").agg(sorted_matches.alias("matches")),
        "licence-matches",
    )
    return doc_stats.join(doc_matches, "document", "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _tokenise_templates(
    spark: SparkSession, templates: Sequence[LicenceTemplate]
) -> DataFrame:
    """Return one row per template word with its offset. Key phrase words include the phrase and their index in it."""
    parts = []
    for template_index, template in enumerate(templates):
        segments = template.text.replace("]", "[").split("[")
        if len(segments) == 1 or len(segments) % 2 == 0:
            raise ValueError(
                f"the template for {template.label} needs key phrases in matching square brackets"
            )
        for part, text in enumerate(segments):
            parts.append(
                {
                    "template": template_index,
                    "label": template.label,
                    "part": part,
                    "text": text,
                }
            )
    offset = F.row_number().over(
        Window.partitionBy("template").orderBy("part", "within")
    )
    return (
        create_summary_df(
            spark, parts, "template int, label string, part int, text string"
        )
        .withColumn("words", words(F.col("text")))
        .select("*", F.posexplode("words").alias("within", "word"))
        .withColumns(
            {"phrase": F.when(F.col("part") % 2 == 1, F.col("words")), "offset": offset}
        )
        .drop("text", "words")
    )


def _build_postings(
    template_words: DataFrame, doc_stats: DataFrame, rare_words: int
) -> DataFrame:
    """Return each template's rare words with their IDF, the template's total IDF and its key phrase part numbers."""
    doc_frequencies = (
        doc_stats.select(F.explode("licence_words").alias("word"))
        .groupBy("word")
        .count()
    )
    # Store IDF as integer thousandths so that sums do not depend on row order.
    idf = F.round(
        1000 * (1 + F.log((doc_stats.count() + 1) / (F.zeroifnull("count") + 1)))
    ).cast("long")
    template_window = Window.partitionBy("template")
    rarest_first = (F.desc("idf"), "offset")
    n_rare = F.least(
        F.greatest(F.count("*").over(template_window) / 2, F.lit(2)), F.lit(rare_words)
    )
    is_rare = F.row_number().over(template_window.orderBy(*rarest_first)) <= n_rare
    is_rarest_in_part = (
        F.row_number().over(
            Window.partitionBy("template", "part").orderBy(*rarest_first)
        )
        == 1
    )
    key_part = F.when(F.col("phrase").isNotNull(), F.col("part"))
    return (
        template_words.join(doc_frequencies, "word", "left")
        .withColumn("idf", idf)
        .withColumns(
            {"is_rare": is_rare, "phrase": F.when(is_rarest_in_part, F.col("phrase"))}
        )
        .filter("is_rare OR phrase IS NOT NULL")
        .withColumns(
            {
                "total_idf": F.sum("idf").over(template_window),
                "key_parts": F.collect_set(key_part).over(template_window),
            }
        )
        .drop("count", "is_rare")
    )


def _lookup_postings(tokenised: DataFrame, index: DataFrame) -> DataFrame:
    """Join document words to their postings. Key phrase postings also get the document words at that position.

    The index is broadcast because it is smaller than the template list and does not grow with the corpus.
    """
    phrase_start = F.col("position") - F.col("within")
    candidate_phrase = F.when(
        phrase_start >= 0, F.slice("words", phrase_start + 1, F.array_size("phrase"))
    )
    return (
        tokenised.select(
            "document", "words", F.posexplode_outer("words").alias("position", "word")
        )
        .join(F.broadcast(index), "word")
        .withColumns(
            {
                "start": F.col("position") - F.col("offset"),
                "word": phrase_start,
                "found": candidate_phrase,
            }
        )
        .drop("words", "position", "within")
        .distinct()
    )


def _intersect_postings(hits: DataFrame, slack: int) -> DataFrame:
    """Return the first key phrase's position wherever all key phrases match, scored by the nearby postings."""

    def collect_nearby(value: Column) -> Column:
        return F.collect_set(value).over(
            Window.partitionBy("document", "template")
            .orderBy("start")
            .rangeBetween(-slack, slack)
        )

    verified_part = F.when(F.col("found") == F.col("phrase"), F.col("part"))
    matched_idf = F.aggregate(
        "postings", F.lit(0).cast("long"), lambda acc, posting: acc + posting["idf"]
    )
    return (
        hits.withColumns(
            {
                "postings": collect_nearby(F.struct("offset", "idf")),
                "verified_parts": collect_nearby(verified_part),
            }
        )
        .filter(
            (verified_part == F.array_min("key_parts"))
            & (F.size("verified_parts") == F.size("key_parts"))
        )
        .select(
            "document",
            "word",
            "template",
            "label",
            (matched_idf / F.col("total_idf")).alias("score"),
        )
    )
