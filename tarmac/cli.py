"""Jobs for airline on-time data. Paths may be on any file system that Spark can reach."""

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarmac.ml.linear import LinearModel
from tarmac.ml.pipelines import export_pipeline, load_model
from tarmac.ml.targets import TARGETS, Target
from tarmac.operators.cleaning import clean_flights, parse_flights
from tarmac.operators.serving import monthly_stats
from tarmac.plans import (
    batch_layer,
    clean,
    deliveries,
    feed,
    intake,
    live_search,
    report,
    score,
    speed_layer,
    train,
)
from tarmac.queries import named_queries
from tarmac.schema import RAW_SCHEMA
from tarmac.sources.archives import read_archives, unpack_archives
from tarmac.sources.destinations import (
    ConsoleSink,
    ParquetFolder,
    SearchBulkFiles,
    SearchCluster,
)
from tarmac.sources.live_tables import (
    TARGET_FILE_BYTES,
    AppendOnlyTable,
    BatchCommitLog,
)
from tarmac.sources.parquet_table import flight_table
from tarmac.sources.topics import (
    LIVE_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
    stream_parquet,
)
from tarmac.streaming.runner import StreamSettings

Job = Callable[[SparkSession, Namespace], None]
OptionAdder = Callable[[ArgumentParser], object]

_JOBS: dict[str, tuple[Job, Sequence[OptionAdder]]] = {}


def _register_job(name: str, *options: OptionAdder) -> Callable[[Job], Job]:
    """Register a function as a subcommand. Its docstring is the help text."""

    def register(job: Job) -> Job:
        _JOBS[name] = (job, options)
        return job

    return register


def _option(flag: str, **kwargs) -> OptionAdder:
    return lambda parser: parser.add_argument(flag, **kwargs)


def _mutually_exclusive(*options: OptionAdder, required: bool = True) -> OptionAdder:
    return lambda parser: _combine_options(*options)(
        parser.add_mutually_exclusive_group(required=required)
    )


def _combine_options(*options: OptionAdder) -> OptionAdder:
    return lambda parser: [add_option(parser) for add_option in options]


def _key_value_option(flag: str, help_text: str) -> OptionAdder:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError("expected KEY=VALUE")
        return key, value

    return _option(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=f"{help_text}; repeatable",
    )


_RAW_INPUT_OPTIONS = _combine_options(
    _mutually_exclusive(
        _option("--csv", metavar="PATTERN", help="raw CSV files"),
        _option("--archives", metavar="PATTERN", help="monthly ZIP archives"),
        _option("--raw-table", metavar="PATH", help="raw records stored as Parquet"),
    ),
    _option(
        "--audit",
        metavar="FOLDER",
        help="where to list the files found and rejected (default: TABLE.audit)",
    ),
)
_TABLE_OPTION = _option(
    "--table", required=True, metavar="PATH", help="the clean flight table"
)
_MODELS_OPTION = _option(
    "--models", required=True, metavar="FOLDER", help="the folder of the saved models"
)
_PREFIX_OPTION = _option(
    "--prefix",
    default=report.REPORT_PREFIX,
    help="start of each report's name (default: %(default)s)",
)
_PARQUET_SINK_OPTION = _option(
    "--to", metavar="FOLDER", help="publish as Parquet tables"
)
_SEARCH_SINK_OPTION = _option(
    "--search", metavar="NODES", help="publish as Elasticsearch indices"
)
_BULK_FILES_SINK_OPTION = _option(
    "--bulk-files", metavar="FOLDER", help="publish as Elasticsearch bulk requests"
)
_SEARCH_CONNECTOR_OPTIONS = _key_value_option(
    "--search-option", "a setting of the Elasticsearch connector"
)
_SINK_OPTIONS = _combine_options(
    _mutually_exclusive(
        _PARQUET_SINK_OPTION, _SEARCH_SINK_OPTION, _BULK_FILES_SINK_OPTION
    ),
    _SEARCH_CONNECTOR_OPTIONS,
)
_OPTIONAL_SINK_OPTIONS = _combine_options(
    _mutually_exclusive(
        _PARQUET_SINK_OPTION,
        _SEARCH_SINK_OPTION,
        _BULK_FILES_SINK_OPTION,
        required=False,
    ),
    _SEARCH_CONNECTOR_OPTIONS,
)
_MODEL_IMPORT_EXPORT_OPTIONS = _combine_options(
    _option(
        "--model",
        required=True,
        choices=[target.name for target in TARGETS],
        help="which classifier",
    ),
    _MODELS_OPTION,
    _option(
        "--pipeline",
        required=True,
        metavar="FOLDER",
        help="the classifier as an MLlib PipelineModel",
    ),
)
_TOPIC_OPTIONS = _combine_options(
    _mutually_exclusive(
        _option("--kafka", metavar="SERVERS", help="Kafka bootstrap servers"),
        _option(
            "--topic-folder",
            metavar="FOLDER",
            help="a Parquet folder in place of a broker",
        ),
    ),
    _option(
        "--topic", default=LIVE_TOPIC, help="the topic's name (default: %(default)s)"
    ),
    _key_value_option(
        "--topic-option", "a setting of the Kafka connector or the file stream"
    ),
)
_STARTING_OFFSETS_OPTION = _option(
    "--start",
    choices=("earliest", "latest"),
    default="latest",
    help="where a new job begins on Kafka",
)
_KEEP_NULLS_OPTION = _option(
    "--keep-nulls", action="store_true", help="send missing values as null instead of 0"
)
_CHECKPOINTS_OPTION = _option(
    "--checkpoints",
    required=True,
    metavar="FOLDER",
    help="shared folder from which to resume",
)
_STREAM_OPTIONS = _combine_options(
    _CHECKPOINTS_OPTION,
    _option(
        "--catch-up", action="store_true", help="stop after processing what is there"
    ),
    _option(
        "--trigger-seconds",
        type=int,
        metavar="N",
        help="override the interval between micro-batches",
    ),
    _option(
        "--small-state-partitions",
        type=int,
        default=StreamSettings.small_state_partitions,
        metavar="N",
        help="for state bounded by carriers and dates; 0 takes the session's (default: %(default)s)",
    ),
)
_SAMPLING_SETTINGS = ("sample_fraction", "sample_seed", "split_seed")


def _add_sampling_options(parser: ArgumentParser) -> None:
    for target in TARGETS:
        for setting in _SAMPLING_SETTINGS:
            default = getattr(target, setting)
            flag = f"--{target.name}-{setting.replace('_', '-')}"
            parser.add_argument(
                flag,
                type=type(default),
                default=default,
                metavar="N",
                help="default: %(default)s",
            )


def _build_targets(args: Namespace) -> list[Target]:
    return [
        replace(
            target,
            **{
                setting: getattr(args, f"{target.name}_{setting}")
                for setting in _SAMPLING_SETTINGS
            },
        )
        for target in TARGETS
    ]


def _read_raw_input(spark: SparkSession, args: Namespace) -> DataFrame:
    audit_sink = intake.audit_folder(args.table) if "table" in args else None
    audit_sink = ParquetFolder(args.audit) if args.audit else audit_sink
    if args.csv:
        return intake.read_validated_csv(spark, args.csv, audit_sink)
    if args.archives:
        return intake.audit_delivery(
            unpack_archives(read_archives(spark, args.archives)), audit_sink
        )
    return spark.read.parquet(args.raw_table)


def _flights(spark: SparkSession, args: Namespace) -> DataFrame:
    return flight_table(spark, args.table).read()


def _build_sink(
    args: Namespace,
) -> ParquetFolder | SearchCluster | SearchBulkFiles | None:
    if args.search:
        return SearchCluster(args.search, dict(args.search_option))
    if args.bulk_files:
        return SearchBulkFiles(args.bulk_files)
    return ParquetFolder(args.to) if args.to else None


def _build_topic(args: Namespace, starting_offsets: str = "latest") -> Topic:
    if args.kafka:
        return KafkaTopic(
            args.kafka, args.topic, starting_offsets, dict(args.topic_option)
        )
    return FolderTopic(args.topic_folder, args.topic, dict(args.topic_option))


def _get_model_path(args: Namespace) -> str:
    return train.model_path(
        args.models, next(target for target in TARGETS if target.name == args.model)
    )


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(
        args.checkpoints,
        args.catch_up,
        args.trigger_seconds,
        args.small_state_partitions,
    )


def _parse_month(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m")


@_register_job(
    "clean",
    _RAW_INPUT_OPTIONS,
    _TABLE_OPTION,
    _option(
        "--delay-threshold",
        type=float,
        default=0,
        metavar="MINUTES",
        help="later arrivals count as delayed",
    ),
)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the flight table with cleaned raw records."""
    clean.store_clean(
        _read_raw_input(spark, args),
        flight_table(spark, args.table),
        args.delay_threshold,
    )


@_register_job(
    "reload",
    _RAW_INPUT_OPTIONS,
    _TABLE_OPTION,
    _option(
        "--since",
        type=_parse_month,
        required=True,
        metavar="YYYY-MM",
        help="first month",
    ),
)
def _reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the flight table's partitions for the months in the input."""
    clean.reload_months(
        _read_raw_input(spark, args),
        flight_table(spark, args.table),
        args.since.year,
        args.since.month,
    )


@_register_job("upsert", _RAW_INPUT_OPTIONS, _TABLE_OPTION)
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert new flights and corrections into the flight table, keyed by flight leg."""
    clean.upsert_legs(_read_raw_input(spark, args), flight_table(spark, args.table))


@_register_job("append", _RAW_INPUT_OPTIONS, _TABLE_OPTION)
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append flights that are not already in the flight table."""
    print(
        f"Added {deliveries.append_new_flights(parse_flights(_read_raw_input(spark, args)), args.table)} flights"
    )


@_register_job(
    "clean-stream",
    _option("--deliveries", required=True, metavar="FOLDER", help="raw Parquet"),
    _TABLE_OPTION,
    _STREAM_OPTIONS,
)
def _clean_stream(spark: SparkSession, args: Namespace) -> None:
    """Clean incoming raw Parquet files and stream them into the flight table."""
    deliveries.clean_deliveries(
        stream_parquet(spark, args.deliveries, RAW_SCHEMA),
        args.table,
        _build_stream_settings(args),
    )


@_register_job(
    "watch-csv",
    _option("--folder", required=True, help="where raw CSV files land, at any depth"),
    _option(
        "--names",
        default="*.csv",
        metavar="PATTERN",
        help="the names of deliveries (default: %(default)s)",
    ),
    _TABLE_OPTION,
    _STREAM_OPTIONS,
)
def _watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Validate incoming CSV files and append their new flights to the flight table."""
    deliveries.watch_csv_folder(
        spark, args.folder, args.names, args.table, _build_stream_settings(args)
    )


@_register_job(
    "load-extracts",
    _option("--csv", default=[], metavar="PATTERN", help="CSV files"),
    _option("--archives", default=[], metavar="PATTERN", help="ZIP archives"),
    _TABLE_OPTION,
    _option(
        "--output",
        required=True,
        metavar="PATH",
        help="the flight table to make of the extracts",
    ),
)
def _load_extracts(spark: SparkSession, args: Namespace) -> None:
    """Enrich the download form's 27-column extracts and write them to a separate flight table."""
    archives = read_archives(spark, args.archives)
    clean.load_form_extracts(
        args.csv, archives, flight_table(spark, args.table), args.output
    )


@_register_job(
    "report",
    _TABLE_OPTION,
    _SINK_OPTIONS,
    _PREFIX_OPTION,
    _option("--ordered", action="store_true", help="sort by time, carrier"),
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the 13 carrier reports."""
    report.publish_carrier_reports(
        _flights(spark, args), _build_sink(args), args.prefix, args.ordered
    )


@_register_job(
    "refresh-report",
    _RAW_INPUT_OPTIONS,
    _TABLE_OPTION,
    _SINK_OPTIONS,
    _PREFIX_OPTION,
    _option(
        "--publish-first",
        action="store_true",
        help="first replace the report with the flight table's",
    ),
)
def _refresh_report(spark: SparkSession, args: Namespace) -> None:
    """Add an input batch to the flight table and refresh the affected rows of the monthly delay report."""
    if args.publish_first:
        report.publish_monthly_delay(
            _flights(spark, args), _build_sink(args), args.prefix
        )
    report.refresh_monthly_delay(
        _read_raw_input(spark, args),
        flight_table(spark, args.table),
        _build_sink(args),
        args.prefix,
    )


@_register_job("train", _TABLE_OPTION, _MODELS_OPTION, _add_sampling_options)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the delay and cancellation models."""
    train.train_models(_flights(spark, args), args.models, _build_targets(args)).show()


@_register_job("tune", _TABLE_OPTION, _MODELS_OPTION)
def _tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the delay model's regularisation and save the best setting."""
    train.tune_delay_model(_flights(spark, args), args.models).show()


@_register_job("train-alternatives", _TABLE_OPTION, _MODELS_OPTION)
def _train_alternatives(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the random forest delay model and the class-balanced cancellation model."""
    train.train_forest(_flights(spark, args), args.models)
    train.train_balanced(_flights(spark, args), args.models)


@_register_job("export-model", _MODEL_IMPORT_EXPORT_OPTIONS)
def _export_model(spark: SparkSession, args: Namespace) -> None:
    """Export a trained classifier as an MLlib pipeline that any Spark application can load."""
    export_pipeline(
        spark, LinearModel.load(spark, _get_model_path(args)), args.pipeline
    )


@_register_job("import-model", _MODEL_IMPORT_EXPORT_OPTIONS)
def _import_model(spark: SparkSession, args: Namespace) -> None:
    """Import a pipeline trained by another Spark application, for scoring without retraining."""
    load_model(spark, args.pipeline).save(spark, _get_model_path(args))


@_register_job("score", _RAW_INPUT_OPTIONS, _MODELS_OPTION, _SINK_OPTIONS)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Publish both models' predictions for an input batch."""
    score.publish_predictions(
        clean_flights(_read_raw_input(spark, args)), args.models, _build_sink(args)
    )


@_register_job(
    "batch",
    _RAW_INPUT_OPTIONS,
    _TABLE_OPTION,
    _SINK_OPTIONS,
    _MODELS_OPTION,
    _PREFIX_OPTION,
)
def _batch(spark: SparkSession, args: Namespace) -> None:
    """Clean, report and train in one run."""
    table = flight_table(spark, args.table)
    batch_layer.run_batch_layer(
        _read_raw_input(spark, args), table, _build_sink(args), args.models, args.prefix
    ).show()


@_register_job("publish", _RAW_INPUT_OPTIONS, _TOPIC_OPTIONS, _KEEP_NULLS_OPTION)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Send raw records to the live topic as JSON events."""
    feed.publish_events(
        _read_raw_input(spark, args),
        _build_topic(args),
        fill_missing=not args.keep_nulls,
    )


@_register_job(
    "echo",
    _TOPIC_OPTIONS,
    _STARTING_OFFSETS_OPTION,
    _OPTIONAL_SINK_OPTIONS,
    _STREAM_OPTIONS,
)
def _echo(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic unchanged to a sink (the console by default)."""
    feed.copy_topic(
        spark,
        _build_topic(args, args.start),
        _build_sink(args) or ConsoleSink(),
        _build_stream_settings(args),
    )


_EXTRA_OUTPUTS = (
    "events",
    "quarantine",
    "latest_flights",
    "airport_hours",
    "delay_streaks",
)


@_register_job(
    "stream",
    _TOPIC_OPTIONS,
    _STARTING_OFFSETS_OPTION,
    _MODELS_OPTION,
    _SINK_OPTIONS,
    _STREAM_OPTIONS,
    _option(
        "--also",
        nargs="+",
        choices=_EXTRA_OUTPUTS,
        default=[],
        help="further live tables to keep",
    ),
    _option(
        "--score-cancellations",
        action="store_true",
        help="also score events with the cancellation model",
    ),
    _option(
        "--history",
        metavar="PATH",
        help="also compare each route with this flight table",
    ),
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Score live events and maintain their monthly statistics."""
    topic = _build_topic(args, args.start)
    with speed_layer.LiveOutputs(
        spark, topic, _build_sink(args), _build_stream_settings(args)
    ) as outputs:
        outputs.scored_events(args.models)
        outputs.monthly_stats()
        for name in set(args.also):
            getattr(outputs, name)()
        if args.score_cancellations:
            outputs.cancellation_scores(args.models)
        if args.history:
            outputs.route_months(flight_table(spark, args.history).read())


@_register_job(
    "live-search",
    _TOPIC_OPTIONS,
    _STARTING_OFFSETS_OPTION,
    _MODELS_OPTION,
    _TABLE_OPTION,
    _option(
        "--bulk-files",
        required=True,
        metavar="FOLDER",
        help="where to write the requests",
    ),
    _STREAM_OPTIONS,
)
def _live_search(spark: SparkSession, args: Namespace) -> None:
    """Stream scored events and monthly statistics (live and merged with history) as Elasticsearch bulk requests."""
    topic = _build_topic(args, args.start)
    bulk_sink = SearchBulkFiles(args.bulk_files)
    live_search.publish_live_search(
        topic,
        args.models,
        _flights(spark, args),
        bulk_sink,
        _build_stream_settings(args),
    )


@_register_job(
    "compact",
    _option(
        "--live-table",
        required=True,
        metavar="PATH",
        help="the folder of a table of live events",
    ),
    _option(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        metavar="N",
        help="default: %(default)s",
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a live table's small files for completed days."""
    print(
        f"Compacted {AppendOnlyTable(BatchCommitLog(spark, args.live_table.rstrip('/'))).compact(args.target_bytes)} days"
    )


@_register_job(
    "replay",
    _RAW_INPUT_OPTIONS,
    _TOPIC_OPTIONS,
    _SINK_OPTIONS,
    _CHECKPOINTS_OPTION,
    _KEEP_NULLS_OPTION,
)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the live monthly statistics by replaying raw records through an empty topic."""
    topic = _build_topic(args, starting_offsets="earliest")
    speed_layer.replay_to_stats(
        _read_raw_input(spark, args),
        topic,
        _build_sink(args),
        args.checkpoints,
        not args.keep_nulls,
    )


@_register_job(
    "merge-stats",
    _TABLE_OPTION,
    _SINK_OPTIONS,
    _option(
        "--live",
        metavar="FOLDER",
        help="the stream's --to (default: it published to the same destination)",
    ),
)
def _merge_stats(spark: SparkSession, args: Namespace) -> None:
    """Merge historical and live monthly statistics and publish them as one table."""
    flights_df = _flights(spark, args)
    live_sink = ParquetFolder(args.live) if args.live else _build_sink(args)
    live_stats_df = live_sink.read_live(
        spark, speed_layer.MONTHLY_STATS, monthly_stats(flights_df).schema
    )
    report.publish_merged_stats(flights_df, live_stats_df, _build_sink(args))


def _add_query_name_argument(parser: ArgumentParser) -> None:
    queries = named_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    summaries = (
        f"  {name:34} {query.__doc__.splitlines()[0]}"
        for name, query in sorted(queries.items())
    )
    parser.epilog = "\n".join(["queries:", *summaries])
    parser.formatter_class = RawDescriptionHelpFormatter


@_register_job(
    "query",
    _add_query_name_argument,
    _option(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the folder with the input tables",
    ),
    _OPTIONAL_SINK_OPTIONS,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and publish its result, or show its first rows."""
    result_df = named_queries()[args.name](spark, args.data)
    if sink := _build_sink(args):
        sink.replace(result_df, args.name)
    else:
        result_df.show(truncate=False)


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="tarmac", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(job=job)
        _combine_options(*options)(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. The master, resources and connector jars come from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarmac").setLevel(logging.INFO)
    args.job(SparkSession.builder.appName(f"tarmac {args.command}").getOrCreate(), args)
