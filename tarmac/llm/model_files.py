"""Save and load a fitted model's NumPy arrays on any file system Spark supports. Loading never runs stored code."""

import io
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from tarmac.filesystem import escape_glob
from tarmac.runtime import create_summary_df

_SCHEMA = "kind string, npz binary"


def save_arrays(
    spark: SparkSession, arrays: Mapping[str, np.ndarray], model_type: str, folder: str
) -> None:
    """Write named arrays, tagged with ``model_type``, to a folder that must not already exist."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    create_summary_df(
        spark, [{"kind": model_type, "npz": buffer.getvalue()}], _SCHEMA
    ).write.parquet(folder)


def load_arrays(
    spark: SparkSession, model_type: str, folder: str
) -> dict[str, np.ndarray]:
    """Load the arrays that ``save_arrays`` wrote for the given ``model_type``."""
    row = spark.read.schema(_SCHEMA).parquet(escape_glob(folder)).first()
    if row is None or row.kind != model_type:
        raise ValueError(f"{folder} holds no {model_type}")
    with np.load(io.BytesIO(row.npz), allow_pickle=False) as archive:
        return dict(archive)
