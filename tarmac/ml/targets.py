"""Prediction targets and training data selection for the delay and cancellation models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.derived import all_not_null
from tarmac.functions.draws import fingerprint, uniform_draw
from tarmac.ml.features import aggregate_examples
from tarmac.schema import FLIGHT_COLUMNS

TRAIN_FRACTION = 0.8

_REQUIRED_COLUMNS = ("OP_CARRIER", "ORIGIN", "DEST", "DISTANCE")


@dataclass(frozen=True)
class Target:
    """A label to predict, with its source column and its sampling and train/test split settings."""

    name: str
    label: str
    source: str
    prediction: str
    margin: str
    sample_fraction: float
    sample_seed: int
    split_seed: int

    def is_reported(self) -> Column:
        """True for flights whose label source column, carrier, route and distance are non-null."""
        return all_not_null([self.source, *_REQUIRED_COLUMNS])

    def is_complete(self) -> Column:
        """True for flights whose label, carrier, route and distance are non-null."""
        return all_not_null([self.label, *_REQUIRED_COLUMNS])

    def is_eligible(self) -> Column:
        """True for complete flights with a valid binary label (0 or 1)."""
        return self.is_complete() & F.col(self.label).isin(0, 1)

    def examples(
        self, flights: DataFrame, by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Aggregate all eligible flights into weighted examples."""
        return aggregate_examples(flights.filter(self.is_eligible()), self.label, by)

    def is_sampled(self, flight_hash: Column) -> Column:
        """True if the flight with this ``flight_fingerprint`` is in the sample."""
        return uniform_draw(flight_hash, self.sample_seed) < self.sample_fraction

    def split(self, flight_hash: Column) -> Column:
        """Assign ``train`` or ``test``. Rehashing keeps the split independent of sampling, even with the same seed."""
        return F.when(
            uniform_draw(F.xxhash64(flight_hash), self.split_seed) < TRAIN_FRACTION,
            "train",
        ).otherwise("test")


DELAY = Target(
    name="delay",
    label="IS_DELAY",
    source="ARR_DELAY",
    prediction="PREDICTED_IS_DELAY",
    margin="DELAY_MARGIN",
    sample_fraction=0.01,
    sample_seed=42,
    split_seed=1234,
)
CANCELLATION = Target(
    name="cancellation",
    label="CANCELLED",
    source="CANCELLED",
    prediction="PREDICTED_CANCELLED",
    margin="CANCEL_MARGIN",
    sample_fraction=0.2,
    sample_seed=123,
    split_seed=5678,
)
TARGETS = (DELAY, CANCELLATION)


def flight_fingerprint() -> Column:
    """Hash all flight columns, because no subset uniquely identifies a cleaned flight."""
    return fingerprint(FLIGHT_COLUMNS)


def training_columns(target: Target) -> list[str]:
    """Return the feature, route and label source column names, with the label last."""
    names = (
        "MONTH",
        "DAYOFMONTH",
        "DAYOFWEEK",
        "OP_CARRIER",
        "ORIGIN",
        "DEST",
        target.source,
        "DISTANCE",
    )
    return [*(name for name in names if name != target.label), target.label]


def build_training_set(flights: DataFrame, target: Target) -> DataFrame:
    """Filter to fully reported flights and select the target's training columns."""
    return flights.filter(target.is_reported()).select(*training_columns(target))


def split_training_set(flights: DataFrame, target: Target) -> DataFrame:
    """Return the same rows as ``build_training_set``, with a train/test SPLIT column."""
    split = target.split(flight_fingerprint()).alias("SPLIT")
    return flights.filter(target.is_reported()).select(*training_columns(target), split)


def sample_for_targets(
    flights: DataFrame, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Explode each flight into one row per target it is complete for, with MODEL, LABEL, SAMPLED and SPLIT.

    This lets all models share a single table scan.
    """
    flight_hash = F.col("fingerprint")
    target_structs = [
        F.struct(
            F.lit(target.name).alias("MODEL"),
            F.when(target.is_complete(), F.col(target.label)).alias("LABEL"),
            target.is_sampled(flight_hash).alias("SAMPLED"),
            target.split(flight_hash).alias("SPLIT"),
        )
        for target in targets
    ]
    return (
        flights.withColumn("fingerprint", flight_fingerprint())
        .select("*", F.inline(F.array(*target_structs)))
        .filter(F.col("LABEL").isNotNull())
        .drop("fingerprint")
    )


def label_counts(flights: DataFrame, targets: Sequence[Target] = TARGETS) -> DataFrame:
    """Count complete flights, classes and positives per model. A model is trainable with at least two classes."""
    labels = [
        F.when(target.is_complete(), F.col(target.label)).alias(target.name)
        for target in targets
    ]
    combination_counts = flights.groupBy(*labels).agg(F.count("*").alias("flights"))

    def build_label_stats(target: Target) -> Column:
        label = F.col(target.name)
        return F.struct(
            F.lit(target.name).alias("model"),
            F.zeroifnull(F.sum(F.when(label.isNotNull(), F.col("flights")))).alias(
                "n_rows"
            ),
            F.count_distinct(label).alias("n_classes"),
            F.zeroifnull(F.sum(F.when(label == 1, F.col("flights")))).alias(
                "n_positive"
            ),
        )

    return (
        combination_counts.agg(
            F.array(*map(build_label_stats, targets)).alias("models")
        )
        .select(F.inline("models"))
        .withColumn("trainable", F.col("n_classes") >= 2)
    )
