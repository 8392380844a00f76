"""Text corpus preprocessing jobs. Tables are stored as Parquet, and the output directory must not already exist."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import Parameter, signature

from pyspark.sql import SparkSession

from tarmac.llm import decontamination, line_dedup, simhash, unigram
from tarmac.llm.language_id import LanguageModel, fit_language_model
from tarmac.llm.licences import scan_licences
from tarmac.llm.pigeonring import Pigeonring
from tarmac.llm.relations import materialise
from tarmac.llm.revisits import resolve_revisits
from tarmac.llm.sampling import SampleBounds
from tarmac.llm.token_files import TokenFormat, count_document_tokens, list_token_files
from tarmac.llm.toxicity import ToxicityModel, fit_toxicity_model
from tarmac.llm.warc import parse_records, read_warc
from tarmac.llm.winnowing import fingerprint_documents


def fit_toxicity(
    spark: SparkSession,
    docs: str,
    labels: str,
    to: str,
    max_rows: int = SampleBounds.max_rows,
) -> None:
    """Fit and save the toxicity model. LABELS must have doc_id and toxic columns."""
    fit_toxicity_model(
        spark.read.parquet(docs), spark.read.parquet(labels), SampleBounds(max_rows)
    ).save(spark, to)


def score_toxicity(spark: SparkSession, docs: str, model: str, to: str) -> None:
    """Score each document for toxicity and classify it using its language's threshold."""
    ToxicityModel.load(spark, model).screen(spark.read.parquet(docs)).write.parquet(to)


def drop_toxic(spark: SparkSession, docs: str, model: str, to: str) -> None:
    """Drop the documents that a saved toxicity model flags as toxic."""
    ToxicityModel.load(spark, model).drop_toxic(spark.read.parquet(docs)).write.parquet(
        to
    )


def fit_languages(
    spark: SparkSession, docs: str, to: str, max_rows: int = SampleBounds.max_rows
) -> None:
    """Fit the language identification model on documents with a non-null lang, and save it."""
    fit_language_model(spark.read.parquet(docs), bounds=SampleBounds(max_rows)).save(
        spark, to
    )


def identify_languages(spark: SparkSession, docs: str, model: str, to: str) -> None:
    """Add each document's predicted language and confidence score."""
    LanguageModel.load(spark, model).identify(spark.read.parquet(docs)).write.parquet(
        to
    )


def fingerprint(
    spark: SparkSession, docs: str, to: str, gram_words: int = 5, window: int = 8
) -> None:
    """List each document's winnowed fingerprints with their positions."""
    fingerprinted = fingerprint_documents(
        spark.read.parquet(docs), k=gram_words, window=window
    )
    fingerprinted.select("doc_id", "fingerprints").write.parquet(to)


def dedup_lines(spark: SparkSession, docs: str, to: str, max_edits: int = 1) -> None:
    """Remove lines within edit distance MAX_EDITS of an earlier line."""
    line_dedup.dedup_lines(spark.read.parquet(docs), max_edits).write.parquet(to)


def drop_near_duplicates(
    spark: SparkSession, docs: str, to: str, shingle_words: int = 4, max_bits: int = 4
) -> None:
    """Cluster near-duplicate documents by SimHash and keep the first in each cluster."""
    simhash.drop_near_duplicates(
        spark.read.parquet(docs), shingle_words, Pigeonring(max_bits)
    ).write.parquet(to)


def decontaminate(
    spark: SparkSession,
    docs: str,
    benchmark: str,
    to: str,
    span: int = 13,
    percent: int = 5,
) -> None:
    """Drop documents whose word overlap with BENCHMARK (columns item_id and text) reaches PERCENT."""
    benchmark_df = spark.read.parquet(benchmark)
    decontamination.decontaminate(
        spark.read.parquet(docs), benchmark_df, span, percent
    ).write.parquet(to)


def find_licences(spark: SparkSession, docs: str, to: str) -> None:
    """List the licence names and notices in each document."""
    scan_licences(spark.read.parquet(docs)).write.parquet(to)


def encode(spark: SparkSession, docs: str, to: str, pieces: str = "") -> None:
    """Add each document's token_ids. PIECES is a SentencePiece file and defaults to the one in TOKENIZER_DIR."""
    unigram.encode_documents(
        spark.read.parquet(docs), unigram.load_model(pieces)
    ).write.parquet(to)


def decode(spark: SparkSession, encoded: str, to: str, pieces: str = "") -> None:
    """Decode token_ids back to text. PIECES must match the file used for encoding."""
    unigram.decode_documents(
        spark.read.parquet(encoded), unigram.load_model(pieces)
    ).write.parquet(to)


def count_tokens(
    spark: SparkSession,
    files: str,
    separator: int,
    to: str,
    dtype: str = TokenFormat.dtype,
    header_bytes: int = 0,
) -> None:
    """Count tokens per document in flat token files. SEPARATOR is the end-of-document token ID."""
    token_format = TokenFormat(separator, dtype, header_bytes)
    count_document_tokens(list_token_files(spark, files), token_format).write.parquet(
        to
    )


def restore_revisits(spark: SparkSession, files: str, to: str) -> None:
    """Resolve not-modified WARC revisit records. Write the original pages to TO/revisits and errors to TO/faults."""
    records = materialise(read_warc(spark, files), "warc-records")
    records.filter("fault IS NOT NULL").select("path", "fault").write.parquet(
        f"{to}/faults"
    )
    resolve_revisits(parse_records(records)).write.parquet(f"{to}/revisits")


JOBS = (
    fit_toxicity,
    score_toxicity,
    drop_toxic,
    fit_languages,
    identify_languages,
    fingerprint,
    dedup_lines,
    drop_near_duplicates,
    decontaminate,
    find_licences,
    encode,
    decode,
    count_tokens,
    restore_revisits,
)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter, excluding ``spark``."""
    parser = ArgumentParser(prog="python -m tarmac.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(signature(job).parameters.values())[1:]:
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)r",
            }
            kwargs = (
                {"required": True}
                if parameter.default is Parameter.empty
                else optional_kwargs
            )
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                type=parameter.annotation,
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. The master, resources and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    job(
        SparkSession.builder.appName(
            f"tarmac.llm {_to_kebab_case(job.__name__)}"
        ).getOrCreate(),
        **options,
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
