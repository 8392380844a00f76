"""Live feed queries. Each streaming query processes all stored topic messages and returns its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.ml.features import NUMERIC_FEATURES
from tarmac.ml.targets import CANCELLATION, DELAY, Target
from tarmac.operators.joins import null_safe_join
from tarmac.operators.serving import monthly_stats
from tarmac.plans import feed, live_search, report, speed_layer
from tarmac.plans.speed_layer import LiveOutputs
from tarmac.plans.train import train_on_full_dataset
from tarmac.queries.cleaning import calendar_sql, cast_sql
from tarmac.queries.reports import (
    DELAY_METRICS_SQL,
    DISTANCE_METRIC_SQL,
    streak_days_sql,
)
from tarmac.runtime import create_temp_folder
from tarmac.schema import (
    CARRIER_MONTH_KEYS,
    EVENT_COLUMNS,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    MESSAGE_ID_COLUMNS,
    Field,
)
from tarmac.sources.dataset import (
    flight_history,
    live_messages,
    raw_flights,
    table_path,
)
from tarmac.sources.destinations import ParquetFolder, SearchBulkFiles
from tarmac.sources.live_tables import LiveTable
from tarmac.sources.topics import FolderTopic
from tarmac.streaming.events import decode_events
from tarmac.streaming.runner import StreamSettings


def _live_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "live_messages"))


def _create_sink_and_settings(
    spark: SparkSession,
) -> tuple[ParquetFolder, StreamSettings]:
    root_dir = create_temp_folder(spark, "stream")
    return ParquetFolder(f"{root_dir}/tables"), StreamSettings(
        f"{root_dir}/checkpoints", catch_up=True
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: LiveTable,
    start_query: Callable[..., None],
    *query_args,
) -> DataFrame:
    sink, settings = _create_sink_and_settings(spark)
    with LiveOutputs(spark, _live_topic(data_dir), sink, settings) as outputs:
        start_query(outputs, *query_args)
    return sink.read_live(spark, table)


def _prepare_model_folder(spark: SparkSession, data_dir: str, target: Target) -> str:
    models_dir = create_temp_folder(spark, "models")
    train_on_full_dataset(flight_history(spark, data_dir), models_dir, target)
    return models_dir


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw records to a folder-backed topic and return its messages with their decoded fields."""
    topic = FolderTopic(f"{create_temp_folder(spark, 'feed')}/topic")
    feed.publish_events(raw_flights(spark, data_dir), topic)
    return decode_events(topic.read(spark), keep=("key", "value")).selectExpr(
        "string(key) AS MESSAGE_KEY", "string(value) AS MESSAGE", *EVENT_COLUMNS
    )


def _sent_field_sql(field: Field) -> str:
    default_expr = "''" if field.type == "string" else f"0::{field.type}"
    raw_expr = f"raw_flights.{field.raw}"
    return f"if(coalesce({raw_expr}, '') = '', {default_expr}, {cast_sql(raw_expr, field.type)}) AS {field.name}"


def sent_events_sql(*extra_exprs: str) -> str:
    """Build a DuckDB query for the published events, with extra non-null expressions over their raw records."""
    columns = ", ".join([*map(_sent_field_sql, EVENT_FIELDS), *extra_exprs])
    return f"SELECT * FROM (SELECT {columns} FROM raw_flights) WHERE COLUMNS(*) IS NOT NULL"


SENT_EVENTS_SQL = sent_events_sql()


def topic_echo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic unchanged to a sink and return the copy."""
    sink, settings = _create_sink_and_settings(spark)
    feed.copy_topic(spark, _live_topic(data_dir), sink, settings)
    return sink.read_live(spark, feed.TOPIC_COPY)


TOPIC_COPY_SQL = (
    "SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM live_messages"
)


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each live message into a typed event with calendar fields and the actual delay label."""
    return _run_stream_to_completion(
        spark, data_dir, speed_layer.EVENTS, LiveOutputs.events
    )


def _json_field_sql(field: Field) -> str:
    text_expr = f"(body ->> '$.{field.name}')"
    if field.type == "string":
        return f"{text_expr} AS {field.name}"
    numeric_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if field.type == "float" else ""
    )
    is_number = f"json_type(body, '$.{field.name}') IN ({numeric_types})"
    return f"CASE WHEN {is_number} THEN {cast_sql(text_expr, field.type)} END AS {field.name}"


def enriched_sql(events_query: str) -> str:
    """Build a DuckDB query that adds the parsed date, calendar fields and delay label to events."""
    return rf"""
        WITH split AS (
            SELECT *, regexp_extract(trim(FL_DATE), '(?s)^(\d{{4}})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?$',
                                     ['y', 'm', 'd']) AS part
            FROM ({events_query})),
        dated AS (
            SELECT * EXCLUDE (part),
                   try_cast(nullif(nullif(part.y, ''), '0000') || '-' || if(part.m = '', '1', part.m)
                            || '-' || if(part.d = '', '1', part.d) AS date) AS FL_DATE_TS
            FROM split)
        SELECT *, {calendar_sql("FL_DATE_TS")}, (ARR_DELAY > 0)::int AS IS_DELAY_ACTUAL FROM dated"""


_MESSAGES_WITH_EVENTS_SQL = enriched_sql(f"""
    SELECT * EXCLUDE (text, body), {", ".join(map(_json_field_sql, EVENT_FIELDS))}
    FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS body
          FROM (SELECT *, try(decode(value)) AS text FROM ({TOPIC_COPY_SQL})))""")
DECODED_EVENTS_SQL = f"SELECT * EXCLUDE (key, value, timestamp, timestampType) FROM ({_MESSAGES_WITH_EVENTS_SQL})"


def stream_score_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live event with a delay model trained on the flight history."""
    models_dir = _prepare_model_folder(spark, data_dir, DELAY)
    return _run_stream_to_completion(
        spark,
        data_dir,
        speed_layer.SCORED_EVENTS,
        LiveOutputs.scored_events,
        models_dir,
    )


def stream_score_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live event's margin and prediction from a cancellation model trained on the flight history."""
    models_dir = _prepare_model_folder(spark, data_dir, CANCELLATION)
    scored_df = _run_stream_to_completion(
        spark,
        data_dir,
        speed_layer.CANCELLATION_SCORES,
        LiveOutputs.cancellation_scores,
        models_dir,
    )
    margin_col = F.col(CANCELLATION.margin).alias("MARGIN")
    return scored_df.select(
        *MESSAGE_ID_COLUMNS,
        "OP_CARRIER",
        *NUMERIC_FEATURES,
        "CANCELLED",
        margin_col,
        CANCELLATION.prediction,
    )


def stream_score_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream without a model and return all events with null predictions."""
    empty_models_dir = create_temp_folder(spark, "models")
    return _run_stream_to_completion(
        spark,
        data_dir,
        speed_layer.SCORED_EVENTS,
        LiveOutputs.scored_events,
        empty_models_dir,
    )


UNSCORED_EVENTS_SQL = (
    f"SELECT *, NULL::int AS PREDICTED_IS_DELAY FROM ({DECODED_EVENTS_SQL})"
)


def stream_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running delay, cancellation, diversion and distance statistics per carrier and month."""
    return _run_stream_to_completion(
        spark, data_dir, speed_layer.MONTHLY_STATS, LiveOutputs.monthly_stats
    )


def _monthly_stats_sql(source_query: str) -> str:
    return f"""
        SELECT OP_CARRIER, YEAR, MONTH, {DELAY_METRICS_SQL}, sum(CANCELLED)::bigint AS TOTAL_CANCELLED,
               sum(DIVERTED)::bigint AS TOTAL_DIVERTED, {DISTANCE_METRIC_SQL}
        FROM ({source_query}) GROUP BY ALL"""


LIVE_MONTHLY_STATS_SQL = _monthly_stats_sql(DECODED_EVENTS_SQL)


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer and return its monthly statistics joined with scored event counts."""
    sink, settings = _create_sink_and_settings(spark)
    models_dir = _prepare_model_folder(spark, data_dir, DELAY)
    speed_layer.run_speed_layer(
        spark, _live_topic(data_dir), models_dir, sink, settings
    )
    scored_df = sink.read_live(spark, speed_layer.SCORED_EVENTS)
    counts_df = scored_df.groupBy(*CARRIER_MONTH_KEYS).agg(
        F.count("*").alias("N_EVENTS"),
        F.count(DELAY.prediction).alias("N_PREDICTED"),
        F.count_if(F.col(DELAY.prediction) == 1).alias("N_PREDICTED_DELAYED"),
    )
    return null_safe_join(
        sink.read_live(spark, speed_layer.MONTHLY_STATS),
        counts_df,
        CARRIER_MONTH_KEYS,
        "left",
    )


def replay_to_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the live monthly statistics by replaying the raw records through a topic."""
    sink, settings = _create_sink_and_settings(spark)
    topic = FolderTopic(sink.path("replayed_topic"))
    speed_layer.replay_to_stats(
        raw_flights(spark, data_dir), topic, sink, settings.checkpoints
    )
    return sink.read_live(spark, speed_layer.MONTHLY_STATS)


REPLAYED_MONTHLY_STATS_SQL = _monthly_stats_sql(enriched_sql(SENT_EVENTS_SQL))


def merged_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical and live monthly statistics as one table with no overlapping months, and return it."""
    destination = ParquetFolder(create_temp_folder(spark, "serving"))
    speed_stats_df = monthly_stats(decode_events(live_messages(spark, data_dir)))
    report.publish_merged_stats(
        flight_history(spark, data_dir), speed_stats_df, destination
    )
    return destination.read(spark, report.MERGED_STATS)


MERGED_MONTHLY_STATS_SQL = f"""
    SELECT *, 'batch' AS LAYER FROM ({_monthly_stats_sql("SELECT * FROM flight_history")})
    UNION ALL
    SELECT *, 'speed' FROM ({LIVE_MONTHLY_STATS_SQL})
    WHERE YEAR * 100 + MONTH > (SELECT coalesce(max(YEAR * 100 + MONTH), 0) FROM flight_history)"""


_DOCUMENT_FIELDS = (
    f"topic string, partition int, offset bigint, {EVENT_SCHEMA}, FL_DATE_TS date, YEAR int, MONTH int, "
    "DAYOFMONTH int, DAYOFWEEK int, IS_DELAY_ACTUAL int, PREDICTED_IS_DELAY int, AVG_DEP_DELAY double, "
    "AVG_ARR_DELAY double, TOTAL_CANCELLED bigint, TOTAL_DIVERTED bigint, TOTAL_DISTANCE double, LAYER string"
)


def live_search_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bulk requests for scored events and live and merged statistics, and return the final index documents."""
    root_dir = create_temp_folder(spark, "live-search")
    history_df = flight_history(spark, data_dir)
    bulk_files = SearchBulkFiles(f"{root_dir}/requests")
    settings = StreamSettings(f"{root_dir}/checkpoints", catch_up=True)
    models_dir = _prepare_model_folder(spark, data_dir, DELAY)
    live_search.publish_live_search(
        _live_topic(data_dir), models_dir, history_df, bulk_files, settings
    )
    documents_df = bulk_files.read_documents(spark).withColumnRenamed(
        "DOCUMENT_ID", "DOC_ID"
    )
    return documents_df.select(
        "*", F.inline(F.array(F.from_json("DOCUMENT", _DOCUMENT_FIELDS)))
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live messages quarantined for an unusable payload, date, carrier or distance, with the reason."""
    return _run_stream_to_completion(
        spark, data_dir, speed_layer.QUARANTINE, LiveOutputs.quarantine
    )


QUARANTINE_SQL = f"""
    SELECT topic, partition, "offset",
           CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
                WHEN {" AND ".join(f"{name} IS NULL" for name in EVENT_COLUMNS)} THEN 'unreadable'
                WHEN FL_DATE_TS IS NULL THEN 'bad_date'
                WHEN coalesce(OP_CARRIER, '') = '' THEN 'no_carrier'
                WHEN DISTANCE IS NULL THEN 'no_distance' END AS REASON,
           value
    FROM ({_MESSAGES_WITH_EVENTS_SQL}) WHERE REASON IS NOT NULL"""


def stream_latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's repeated and corrected events, keeping the latest record per flight leg."""
    return _run_stream_to_completion(
        spark, data_dir, speed_layer.LATEST_FLIGHTS, LiveOutputs.latest_flights
    )


LATEST_FLIGHTS_SQL = f"""
    SELECT FL_DATE_TS, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, count(*) OVER leg AS N_MESSAGES,
           timestamp AS LAST_SENT, DEP_DELAY, ARR_DELAY, CANCELLED, DIVERTED
    FROM ({_MESSAGES_WITH_EVENTS_SQL})
    WHERE FL_DATE_TS IS NOT NULL AND OP_CARRIER <> '' AND OP_CARRIER_FL_NUM <> '' AND ORIGIN <> '' AND DEST <> ''
    WINDOW leg AS (PARTITION BY FL_DATE_TS, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST)
    QUALIFY row_number() OVER (leg ORDER BY timestamp DESC, "offset" DESC, partition DESC, topic DESC) = 1"""


def stream_hourly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays and cancellations per departure airport and hour."""
    return _run_stream_to_completion(
        spark, data_dir, speed_layer.AIRPORT_HOURS, LiveOutputs.airport_hours
    )


AIRPORT_HOURS_SQL = f"""
    SELECT date_trunc('hour', timestamp) AS HOUR_START, ORIGIN, count(*) AS N_EVENTS,
           count(*) FILTER (ARR_DELAY > 0) AS N_DELAYED, count(*) FILTER (CANCELLED = 1) AS N_CANCELLED,
           avg(DEP_DELAY) AS AVG_DEP_DELAY
    FROM ({_MESSAGES_WITH_EVENTS_SQL}) GROUP BY ALL"""


def stream_vs_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's live arrival delays with its historical mean for the same calendar month."""
    history_df = flight_history(spark, data_dir)
    return _run_stream_to_completion(
        spark, data_dir, speed_layer.ROUTE_MONTHS, LiveOutputs.route_months, history_df
    )


ROUTE_MONTHS_SQL = f"""
    WITH history AS (SELECT ORIGIN, DEST, MONTH, avg(ARR_DELAY) AS usual FROM flight_history GROUP BY ALL)
    SELECT ORIGIN, DEST, YEAR, MONTH, count(*) AS N_EVENTS, avg(ARR_DELAY) AS LIVE_AVG_ARR_DELAY,
           usual AS HIST_AVG_ARR_DELAY, count(*) FILTER (ARR_DELAY > usual) AS N_ABOVE_HISTORY
    FROM ({DECODED_EVENTS_SQL}) LEFT JOIN history USING (ORIGIN, DEST, MONTH)
    WHERE FL_DATE_TS IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL AND ARR_DELAY IS NOT NULL
      AND CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1
    GROUP BY ALL"""


def stream_delay_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's longest and current streaks of delayed days from the live feed."""
    return _run_stream_to_completion(
        spark, data_dir, speed_layer.DELAY_STREAKS, LiveOutputs.delay_streaks
    )


_LIVE_DAILY_DELAY_SQL = f"""
    SELECT OP_CARRIER, YEAR, FL_DATE_TS AS FL_DATE, avg(ARR_DELAY) AS AVG_DAILY_ARR_DELAY,
           max(FL_DATE_TS) OVER (PARTITION BY OP_CARRIER, YEAR) AS LAST_DATE
    FROM ({DECODED_EVENTS_SQL}) WHERE FL_DATE_TS IS NOT NULL AND ARR_DELAY IS NOT NULL
    GROUP BY OP_CARRIER, YEAR, FL_DATE_TS"""
LIVE_DELAY_STREAKS_SQL = f"""
    SELECT OP_CARRIER, YEAR, max(STREAK_DAYS) AS MAX_CONSEC_DELAY_DAYS, LAST_DATE,
           max(if(FL_DATE = LAST_DATE, STREAK_DAYS, 0)) AS CURRENT_STREAK_DAYS
    FROM ({streak_days_sql(_LIVE_DAILY_DELAY_SQL, "OP_CARRIER")}) GROUP BY ALL"""
