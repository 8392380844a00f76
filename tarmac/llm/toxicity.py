"""Toxicity filtering using convolutional network scores and per-language thresholds."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.filesystem import escape_glob
from tarmac.llm.convnet import ConvNet, ConvNetSettings, train_convnet
from tarmac.llm.model_files import load_arrays, save_arrays
from tarmac.llm.relations import broadcast_if_small, unique_column_name, materialise
from tarmac.llm.sampling import SampleBounds
from tarmac.llm.slabs import map_batches

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100
_MODEL_KIND = "toxicity network"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network and a lookup table with the ``threshold`` for each ``lang``."""

    network: ConvNet
    thresholds: DataFrame

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the network and the thresholds table. Raise an error if the folder already contains a model."""
        save_arrays(spark, vars(self.network), _MODEL_KIND, f"{folder}/network")
        self.thresholds.write.parquet(f"{folder}/thresholds")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        network = ConvNet(**load_arrays(spark, _MODEL_KIND, f"{folder}/network"))
        return cls(network, spark.read.parquet(escape_glob(f"{folder}/thresholds")))

    def screen(self, docs: DataFrame) -> DataFrame:
        """Add each full text's ``score`` from 0 to 1, its language's ``threshold`` and a ``rejected`` flag.

        The score depends only on the text, and null is scored as an empty string. A null language is treated as
        a separate language; languages without labels use the default threshold. Scores at or above the threshold
        are rejected. Duplicate rows are preserved, and empty input returns no rows. Existing columns with these
        three names are overwritten.
        """
        return self._with_verdict(docs, "score", "threshold", "rejected")

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Drop the rows that ``screen`` rejects, preserving the input schema."""
        score_col, threshold_col, rejected_col = (
            unique_column_name(docs, name)
            for name in ("score", "threshold", "rejected")
        )
        scored_docs = self._with_verdict(docs, score_col, threshold_col, rejected_col)
        return scored_docs.filter(~F.col(rejected_col)).drop(
            score_col, threshold_col, rejected_col
        )

    def _with_verdict(
        self, docs: DataFrame, score_col: str, threshold_col: str, rejected_col: str
    ) -> DataFrame:
        calibration_col = unique_column_name(docs, "calibration")
        calibration = F.col(calibration_col)
        threshold_lookup = broadcast_if_small(
            self.thresholds.select(F.struct("lang", "threshold").alias(calibration_col))
        )
        return (
            docs.join(
                threshold_lookup, F.col("lang").eqNullSafe(calibration["lang"]), "left"
            )
            .withColumn(score_col, toxicity_score(F.col("text"), self.network))
            .withColumn(
                threshold_col,
                F.coalesce(calibration["threshold"], F.lit(DEFAULT_THRESHOLD)),
            )
            .withColumn(rejected_col, F.col(score_col) >= F.col(threshold_col))
            .drop(calibration_col)
        )


def toxicity_score(text: Column, network: ConvNet) -> Column:
    """Return the probability that a text is toxic."""
    return map_batches(F.make_valid_utf8(text), network.predict, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    settings: ConvNetSettings = ConvNetSettings(),
) -> ToxicityModel:
    """Train the network on a sample within ``bounds``, then calibrate thresholds on all labelled documents.

    ``docs`` has doc_id, text and lang, and ``labels`` has doc_id and toxic. Labels other than 0 and 1 are
    ignored, and a document with both labels counts as toxic. If either class is missing, all texts get the same score.
    """
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    valid_labels = materialise(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")),
        "toxicity-labels",
    )
    texts = docs.select("doc_id", "text", "lang")
    sampled_docs = texts.join(
        broadcast_if_small(bounds.draw(valid_labels, by="doc_id")), "doc_id"
    )
    network = _train(bounds.collect(sampled_docs), settings)
    pa.default_memory_pool().release_unused()
    scored_docs = texts.join(broadcast_if_small(valid_labels), "doc_id").withColumn(
        "score", toxicity_score(F.col("text"), network)
    )
    return ToxicityModel(
        network, materialise(calibrate_thresholds(scored_docs), "toxicity-thresholds")
    )


def calibrate_thresholds(scored_docs: DataFrame, penalty: float = 10.0) -> DataFrame:
    """For each ``lang``, find the ``threshold`` on ``score``, in steps of 0.01, that minimises errors against ``label``.

    Deviating from the default costs ``penalty`` errors per unit, which regularises languages with few
    labels. Ties resolve to the highest threshold. Rows are pre-aggregated into a histogram before the shuffle.
    """
    histogram = scored_docs.groupBy(
        "lang", "label", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("bin")
    ).count()
    is_error = (F.col("bin") >= F.col("step")) != (F.col("label") == 1)
    threshold = F.col("step") / _THRESHOLD_STEPS
    cost = F.col("errors") + penalty * F.abs(threshold - DEFAULT_THRESHOLD)
    return (
        histogram.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(F.sum(F.when(is_error, F.col("count")).otherwise(0)).alias("errors"))
        .groupBy("lang")
        .agg(F.min_by(threshold, F.struct(cost, -threshold)).alias("threshold"))
    )


def _train(examples: pa.Table, settings: ConvNetSettings) -> ConvNet:
    labels = examples["label"].to_numpy()
    weights = examples["weight"].to_numpy()
    return train_convnet(examples["text"].combine_chunks(), labels, weights, settings)
