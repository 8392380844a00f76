import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tarmac.llm.prefix_scan import exclusive_prefix_aggregates
from tarmac.llm.token_files import TokenFormat, count_document_tokens, list_token_files
from tests.llm.corpus import table

END = 0x0101
FILES_SCHEMA = "path string, length long"


def brute_force(tokens):
    documents, start = [], 0
    for pos, token in enumerate(tokens):
        if token == END:
            documents.append((len(documents), start, pos - start, True))
            start = pos + 1
    return documents + [(len(documents), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("layout", "block_tokens"),
    [(TokenFormat(END), 3), (TokenFormat(END, ">u4", header_bytes=5), 1 << 22)],
)
def test_token_counts_match_brute_force(spark, tmp_path, layout, block_tokens):
    rng = random.Random(0)
    shards = [
        rng.choices([END, 0x0100, 0x0001, 7, 8, 9], k=4000),
        [END, END, 5, END],
        [5, END, *[6] * 7000, END, 7],
        [5, 6, 7],
        [],
    ]
    for shard_id, tokens in enumerate(shards):
        data = (
            bytes(layout.header_bytes)
            + np.array(tokens, layout.dtype).tobytes()
            + b"\x01"
        )
        (tmp_path / f"shard é {shard_id}.bin").write_bytes(data)
    files = list_token_files(spark, str(tmp_path))
    files = files.union(files).union(
        table(spark, [(None, 9), ("file:/gone", None)], FILES_SCHEMA)
    )
    rows = count_document_tokens(
        files.withColumn("block", F.lit(1)), layout, block_tokens
    ).collect()
    assert sorted((int(row.path[-5]), *row[1:]) for row in rows) == [
        (shard_id, *document)
        for shard_id, tokens in enumerate(shards)
        for document in brute_force(tokens)
    ]


def test_raises_when_file_is_shorter_than_listed(spark, tmp_path):
    (path := tmp_path / "short.bin").write_bytes(bytes(4))
    with pytest.raises(PythonException, match="shorter than it was listed"):
        count_document_tokens(
            table(spark, [(path.as_uri(), 100)], FILES_SCHEMA), TokenFormat(END)
        )


def test_no_files(spark):
    assert (
        count_document_tokens(
            table(spark, [], FILES_SCHEMA), TokenFormat(END)
        ).collect()
        == []
    )


def test_prefix_scan_carries_totals_across_range_buckets(spark):
    rng = random.Random(1)
    rows = [
        (key, pos, rng.choice([None, 1, 5]))
        for key in ("hot", None)
        for pos in rng.sample(range(-200, 200), 90)
    ]
    prefix_sums = exclusive_prefix_aggregates(
        table(spark, rows, "key string, at long, n long"),
        "key",
        "at",
        {"n": F.sum},
        span=7,
    )
    assert {(key, pos): n for key, pos, n in prefix_sums.collect()} == {
        (key, pos): sum(
            n or 0
            for other_key, other_pos, n in rows
            if other_key == key and other_pos < pos
        )
        or None
        for key, pos, _ in rows
    }
