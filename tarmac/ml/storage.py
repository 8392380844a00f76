"""Save and load models as JSON documents on any file system Spark supports."""

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tarmac import filesystem


def save_document(spark: SparkSession, document: dict, folder: str) -> None:
    """Write ``document`` to ``folder`` as JSON, overwriting any existing document."""
    filesystem.require_safe_to_overwrite(spark, folder)
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(document))).write.save(
        folder, "text", "overwrite"
    )


def load_document(spark: SparkSession, folder: str) -> dict:
    """Read the document that ``save_document`` wrote to ``folder``."""
    row = spark.read.text(folder).first() if filesystem.exists(spark, folder) else None
    if row is None:
        raise ValueError(f"{folder} holds no model")
    return json.loads(row.value)
