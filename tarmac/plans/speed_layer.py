"""The speed layer: tables kept up to date from the live topic."""

from pyspark.sql import DataFrame, SparkSession

from tarmac import filesystem
from tarmac.ml.linear import score
from tarmac.ml.pipelines import try_load_model
from tarmac.ml.targets import CANCELLATION, DELAY, Target
from tarmac.operators.serving import monthly_stats
from tarmac.operators.streaks import longest_and_current_streak
from tarmac.plans.feed import publish_events
from tarmac.plans.train import model_path
from tarmac.schema import CARRIER_MONTH_KEYS, MESSAGE_ID_COLUMNS
from tarmac.sources.destinations import StreamSink
from tarmac.sources.live_tables import SENT_DATE, LiveTable, sent_date
from tarmac.sources.parquet_table import ParquetTable
from tarmac.sources.topics import Topic
from tarmac.streaming import aggregates
from tarmac.streaming.events import decode_events, find_invalid_messages
from tarmac.streaming.runner import StreamGroup, StreamSettings

# Live table definitions: name, keys, output mode and trigger interval in seconds.
SCORED_EVENTS = LiveTable(
    "flight_streaming_raw_flights_with_predictions", MESSAGE_ID_COLUMNS, "append", 30
)
MONTHLY_STATS = LiveTable(
    "flight_streaming_agg_carrier_year_month_stats", CARRIER_MONTH_KEYS, "update", 60
)
EVENTS = LiveTable("flight_streaming_events", MESSAGE_ID_COLUMNS, "append", 30)
CANCELLATION_SCORES = LiveTable(
    "flight_streaming_cancellation_scores", MESSAGE_ID_COLUMNS, "append", 30
)
QUARANTINE = LiveTable("flight_streaming_quarantine", MESSAGE_ID_COLUMNS, "append", 30)
DELAY_STREAKS = LiveTable(
    "flight_streaming_delay_streaks", ("OP_CARRIER", "YEAR"), "complete", 60
)
LATEST_FLIGHTS = LiveTable(
    "flight_streaming_latest_flights",
    aggregates.EVENT_LEG_KEYS,
    "update",
    60,
    growing_state=True,
)
AIRPORT_HOURS = LiveTable(
    "flight_streaming_airport_hours",
    ("HOUR_START", "ORIGIN"),
    "update",
    60,
    growing_state=True,
)
ROUTE_MONTHS = LiveTable(
    "flight_streaming_route_months",
    aggregates.ROUTE_MONTH_KEYS,
    "update",
    60,
    growing_state=True,
)


class LiveOutputs(StreamGroup):
    """Streaming queries that write live tables from one topic. Each method starts the query for one table::

        with LiveOutputs(spark, topic, sink, settings) as outputs:
            outputs.monthly_stats()
            outputs.quarantine()

    Every query has its own checkpoint, so tables can be added to a job without affecting the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        sink: StreamSink,
        settings: StreamSettings,
    ):
        super().__init__(settings)
        self._spark = spark
        self._sink = sink
        self._messages = topic.subscribe(spark).withColumn(SENT_DATE, sent_date())
        self._timed_events = decode_events(
            self._messages, keep=(*MESSAGE_ID_COLUMNS, "timestamp", SENT_DATE)
        )
        self.decoded = self._timed_events.drop("timestamp")

    def events(self) -> None:
        """Publish every message as a decoded event."""
        self.publish(self.decoded, EVENTS, self._sink)

    def scored_events(self, model_folder: str) -> None:
        """Publish every event with its delay prediction, which is null if the model cannot be loaded."""
        self.publish(
            self._scored(model_folder, DELAY).drop(DELAY.margin),
            SCORED_EVENTS,
            self._sink,
        )

    def cancellation_scores(self, model_folder: str) -> None:
        """Publish every event with the cancellation model's margin and prediction."""
        self.publish(
            self._scored(model_folder, CANCELLATION), CANCELLATION_SCORES, self._sink
        )

    def quarantine(self) -> None:
        """Publish invalid messages with the reasons they failed validation."""
        self.publish(
            find_invalid_messages(
                self._messages, keep=(*MESSAGE_ID_COLUMNS, SENT_DATE)
            ),
            QUARANTINE,
            self._sink,
        )

    def monthly_stats(self) -> None:
        """Publish running statistics per carrier and flight month."""
        self.publish(monthly_stats(self.decoded), MONTHLY_STATS, self._sink)

    def latest_flights(self) -> None:
        """Publish the latest record for each leg."""
        self.publish(
            aggregates.latest_per_leg(self._timed_events), LATEST_FLIGHTS, self._sink
        )

    def airport_hours(self) -> None:
        """Publish delays and cancellations per departure airport and hour."""
        self.publish(
            aggregates.hourly_by_airport(self._timed_events), AIRPORT_HOURS, self._sink
        )

    def delay_streaks(self) -> None:
        """Publish each carrier's longest and current delay streak.

        A late-arriving event can merge, split or remove streaks, so every batch recomputes them from
        the daily means. That input is small: one row per carrier and date.
        """
        daily_delays = aggregates.daily_carrier_delay(self.decoded)
        self.publish(
            daily_delays, DELAY_STREAKS, self._sink, finish=longest_and_current_streak
        )

    def route_months(self, history: DataFrame) -> None:
        """Publish each route's live delays compared with its historical baseline.

        The baseline is computed on the first run and stored with the checkpoints, so all events
        in a running count are compared with the same value.
        """
        baseline_table = ParquetTable(
            self._spark, f"{self.settings.checkpoints}/route_baseline"
        )
        baseline = baseline_table.write_once(aggregates.route_baseline(history))
        self.publish(
            aggregates.compare_to_baseline(self.decoded, baseline),
            ROUTE_MONTHS,
            self._sink,
        )

    def _scored(self, model_folder: str, target: Target) -> DataFrame:
        """Score the decoded events. The model is loaded only once; restart the job to pick up a newer one."""
        model = try_load_model(self._spark, model_path(model_folder, target))
        return score(self.decoded, model, target.margin, target.prediction)


def run_speed_layer(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    sink: StreamSink,
    settings: StreamSettings,
) -> None:
    """Store every event with a delay prediction and update the monthly statistics until either query fails."""
    with LiveOutputs(spark, topic, sink, settings) as outputs:
        outputs.scored_events(model_folder)
        outputs.monthly_stats()


def replay_to_stats(
    raw: DataFrame,
    topic: Topic,
    sink: StreamSink,
    checkpoint_folder: str,
    fill_missing: bool = True,
) -> None:
    """Rebuild the monthly statistics by publishing raw records to a topic and consuming it from the beginning.

    The topic must be empty and the checkpoint new, or earlier events would be double-counted.
    """
    if filesystem.exists(raw.sparkSession, f"{checkpoint_folder}/{MONTHLY_STATS.name}"):
        raise FileExistsError(
            f"{checkpoint_folder} has been used for the monthly statistics before"
        )
    if not topic.is_empty(raw.sparkSession):
        raise FileExistsError("the topic already holds messages")
    publish_events(raw, topic, fill_missing)
    with LiveOutputs(
        raw.sparkSession, topic, sink, StreamSettings(checkpoint_folder, catch_up=True)
    ) as outputs:
        outputs.monthly_stats()
