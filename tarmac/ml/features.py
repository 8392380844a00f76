"""Feature engineering for the flight models.

The models use only calendar, carrier and distance features, so a large table contains many duplicate
combinations. Training therefore runs on *examples*: the distinct combinations of features and LABEL,
each weighted by its FLIGHTS count. This leaves the objective unchanged and bounds the solver's input
by feature cardinality rather than table size.
"""

import json
import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.runtime import reliable_checkpoint

NUMERIC_FEATURES = ("MONTH", "DAYOFMONTH", "DAYOFWEEK", "DISTANCE")
FEATURE_COLUMNS = (*NUMERIC_FEATURES, "OP_CARRIER")


def aggregate_examples(
    flights: DataFrame, label_col: str, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate flights into weighted examples, with ``by`` as additional grouping keys.

    The result is checkpointed so that neither later passes nor executor loss trigger a rescan of the flights.
    """
    grouped = flights.groupBy(*by, *FEATURE_COLUMNS, F.col(label_col).alias("LABEL"))
    return reliable_checkpoint(grouped.agg(F.count("*").alias("FLIGHTS")))


def as_examples(flights: DataFrame, label_col: str) -> DataFrame:
    """Convert each flight to an example with weight 1, for single-pass workloads."""
    return flights.withColumns({"LABEL": F.col(label_col), "FLIGHTS": F.lit(1)})


def double_array(values: Sequence[float]) -> Column:
    """Build a constant array of doubles from a single literal, regardless of its length."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def encode_carrier(codes: Sequence[str]) -> Column:
    """Return the index of OP_CARRIER in ``codes``, or ``len(codes)`` if it is not found.

    Uses a constant hash table, so the cost per row does not depend on the number of codes.
    """
    buckets = [{} for _ in range(len(codes) + 1)]
    for index, code in enumerate(codes):
        buckets[zlib.crc32(code.encode()) % len(buckets)][code] = index
    hash_table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, int>>")
    carrier = F.col("OP_CARRIER")
    bucket = hash_table[(F.crc32(carrier) % len(buckets)).cast("int")]
    return F.coalesce(F.try_element_at(bucket, carrier), F.lit(len(codes)))


def index_carriers(flights: DataFrame) -> DataFrame:
    """Return each OP_CARRIER's N_ROWS and the INDEX_CARRIER a ``FeatureCoding`` of these flights would assign."""
    rank = F.row_number().over(Window.orderBy(F.desc("N_ROWS"), "OP_CARRIER"))
    return (
        flights.groupBy("OP_CARRIER")
        .agg(F.count("*").alias("N_ROWS"))
        .withColumn("INDEX_CARRIER", rank - 1)
    )


@dataclass(frozen=True)
class FeatureSlot:
    """One position in the feature vector, with its training mean and sample standard deviation."""

    name: str
    mean: float
    deviation: float

    @property
    def scale(self) -> float:
        return 1 / self.deviation if self.deviation else 0.0

    def standardise(self, value: Column | float) -> Column | float:
        """Return the z-score of ``value``, or 0 for a constant feature, which carries no information."""
        return (value - self.mean) / self.deviation if self.deviation else value * 0.0


@dataclass(frozen=True)
class CarrierStats:
    """A carrier's flight count and positive label count in the training set."""

    code: str
    flights: int
    positives: int


@dataclass(frozen=True)
class FeatureCoding:
    """Carrier indices and scaling statistics fitted on a training set.

    The vector layout is MONTH, DAYOFMONTH, DAYOFWEEK, the one-hot encoded carrier, then DISTANCE. Carriers
    are indexed by descending frequency, then by code; a null or unseen carrier gets the next index and
    encodes as all zeros. The result matches chaining MLlib's indexer, encoder, assembler and scaler, but
    this class supports example weights, is fitted in one pass and is applied as column expressions.
    """

    carriers: tuple[CarrierStats, ...]
    numeric: tuple[FeatureSlot, ...]

    @classmethod
    def learn(cls, examples: DataFrame) -> "FeatureCoding":
        """Fit the encoding in one aggregation. Collects one row per carrier, comparable in size to the model."""
        moments = [
            F.expr(
                f"struct(sum(FLIGHTS * double({name})) AS total, sum(FLIGHTS * double({name}) * {name}) AS squares,"
                f" min({name}) AS low, max({name}) AS high) AS {name}"
            )
            for name in NUMERIC_FEATURES
        ]
        carrier_rows = (
            examples.groupBy("OP_CARRIER")
            .agg(
                F.expr("sum(FLIGHTS) AS flights"),
                F.expr("sum(FLIGHTS * LABEL) AS positives"),
                *moments,
            )
            .collect()
        )
        carrier_rows.sort(key=lambda row: (-row.flights, row.OP_CARRIER))
        carriers = tuple(
            CarrierStats(row.OP_CARRIER, row.flights, row.positives or 0)
            for row in carrier_rows
        )
        n_flights = sum(carrier.flights for carrier in carriers)
        numeric = tuple(
            _pool_moments(name, [row[name] for row in carrier_rows], n_flights)
            for name in NUMERIC_FEATURES
        )
        return cls(carriers, numeric)

    @classmethod
    def from_dict(cls, document: dict) -> "FeatureCoding":
        carriers = tuple(CarrierStats(**carrier) for carrier in document["carriers"])
        return cls(carriers, tuple(FeatureSlot(**slot) for slot in document["numeric"]))

    @property
    def flights(self) -> int:
        return sum(carrier.flights for carrier in self.carriers)

    @property
    def positives(self) -> int:
        return sum(carrier.positives for carrier in self.carriers)

    @property
    def obstacle(self) -> str | None:
        """The reason a classifier cannot be fitted on this training set, or None if it can."""
        if self.flights == 0:
            return "there are no training flights"
        if self.positives in (0, self.flights):
            return f"all {self.flights} training flights have the same label"
        return None

    @property
    def carrier_slots(self) -> list[FeatureSlot]:
        n_flights = self.flights
        return [
            _slot_from_sums(
                f"CARRIER={carrier.code}", n_flights, carrier.flights, carrier.flights
            )
            for carrier in self.carriers
        ]

    @property
    def slots(self) -> list[FeatureSlot]:
        *calendar, distance = self.numeric
        return [*calendar, *self.carrier_slots, distance]

    def carrier_index(self) -> Column:
        return encode_carrier([carrier.code for carrier in self.carriers])

    def stages(self, spark: SparkSession) -> list[Transformer]:
        """Return the built-in MLlib stages that add INDEX_CARRIER, ONEHOT_CARRIER and a sparse FEATURES_UNSCALED."""
        codes = [carrier.code for carrier in self.carriers]
        indexer = StringIndexerModel.from_labels(
            codes, "OP_CARRIER", "INDEX_CARRIER", handleInvalid="keep"
        )
        # The encoder reads its category count from the indexer's metadata, so an empty DataFrame is enough.
        empty_df = indexer.transform(
            spark.range(0).select(F.lit("").alias("OP_CARRIER"))
        )
        encoder = OneHotEncoder(
            inputCol="INDEX_CARRIER", outputCol="ONEHOT_CARRIER"
        ).fit(empty_df)
        *calendar, distance = NUMERIC_FEATURES
        input_cols = [*calendar, "ONEHOT_CARRIER", distance]
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="FEATURES_UNSCALED", handleInvalid="keep"
        )
        return [indexer, encoder, assembler]

    def unscaled(self) -> Column:
        """Return the feature vector as an array of unscaled values."""
        values = [F.col(slot.name).cast("double") for slot in self.numeric]
        return self._vector(
            values, [0.0] * len(self.carriers), [1.0] * len(self.carriers)
        )

    def standardised(self) -> Column:
        """Return the feature vector with all features centred and scaled, including the one-hot carriers."""
        values = [
            slot.standardise(F.col(slot.name).cast("double")) for slot in self.numeric
        ]
        off_values, on_values = (
            [slot.standardise(value) for slot in self.carrier_slots]
            for value in (0.0, 1.0)
        )
        return self._vector(values, off_values, on_values)

    def _vector(
        self,
        numeric_cols: Sequence[Column],
        off_values: Sequence[float],
        on_values: Sequence[float],
    ) -> Column:
        *calendar, distance = numeric_cols
        index = self.carrier_index()
        return F.concat(
            F.array(*calendar),
            F.slice(double_array(off_values), 1, index),
            F.slice(double_array(on_values), index + 1, 1),
            F.slice(double_array(off_values), index + 2, len(off_values)),
            F.array(distance),
        )


def _slot_from_sums(
    name: str, count: int, total: float, sum_squares: float
) -> FeatureSlot:
    variance = (sum_squares - total * total / count) / (count - 1) if count > 1 else 0.0
    return FeatureSlot(name, total / count, math.sqrt(max(variance, 0.0)))


def _pool_moments(name: str, moments: Sequence[Row], count: int) -> FeatureSlot:
    """Combine per-carrier moments. Constant features are detected by min == max to avoid rounding error."""
    min_value = min((row.low for row in moments), default=0)
    if min_value == max((row.high for row in moments), default=0):
        return FeatureSlot(name, float(min_value), 0.0)
    return _slot_from_sums(
        name,
        count,
        math.fsum(row.total for row in moments),
        math.fsum(row.squares for row in moments),
    )
