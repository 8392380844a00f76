"""Small synthetic test corpora and pure-Python reference implementations of word tokenization."""

import random
import re
import string

import pyarrow as pa
from hypothesis import HealthCheck, settings

from tarmac.runtime import create_summary_df

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "document",
    "Key",
    "words",
    "hash",
    "line",
    "row",
    "removal",
    "count",
    "calibration",
    "guess",
    "a.b",
)

# Disable Hypothesis deadlines because the first example also loads imports and Unicode tables.
no_deadline = settings(
    deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow]
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples, adding all ``CONFLICTING_COLUMNS``."""
    arrow_table = pa.table(
        {
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.array(
                [row[2] if len(row) > 2 else None for row in rows], pa.string()
            ),
        }
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def table(spark, rows, schema):
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_summary_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def keeps_extra_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def random_text(
    rng: random.Random, n_words: int, syllables="ka lo mi ne ru sa ti vo be du fa go"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
