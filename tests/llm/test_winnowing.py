import random
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from tarmac.llm import text
from tarmac.llm.winnowing import fingerprint_documents, jaccard_similarity
from tests.llm.corpus import documents, keeps_extra_columns, random_text, table, words

EDGE_CASE_TEXTS = [
    None,
    "",
    " .,; ",
    "one",
    "a a a a a a a a a a a a a a a a a a",
    "a b " * 40,
    "É é ß İ\x00K 😀_x y",
]


def brute_force_winnow(tokens, k, window):
    """Compute reference fingerprints by hashing each k-gram from scratch and scanning each window independently."""

    def hash_kgram(kgram):
        token_hashes = (xxhash.xxh64_intdigest(token.encode(), 42) for token in kgram)
        value = reduce(
            lambda acc, token_hash: (acc << 1 | acc >> 63) % 2**64 ^ token_hash,
            token_hashes,
            0,
        )
        return value - (value >> 63 << 64)

    if not tokens:
        return []
    hashes = [hash_kgram(tokens[i : i + k]) for i in range(max(len(tokens) - k + 1, 1))]
    windows = (
        range(i, min(i + window, len(hashes)))
        for i in range(max(len(hashes) - window + 1, 1))
    )
    return [
        (pos, hashes[pos])
        for pos in sorted(
            {
                min(positions, key=lambda pos: (hashes[pos], -pos))
                for positions in windows
            }
        )
    ]


def test_tokenizers_match_reference_regex(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x".join(map(chr, range(300))),
        "tab\tand\x0bmore\x1c\x85 ÜBER",
    ]
    docs = documents(spark, list(enumerate(texts)))
    for source, *tokens in docs.select(
        "text", text.words(F.col("text")), text.split_characters(F.col("text"))
    ).collect():
        assert tokens == [words(source), list("".join(words(source)))]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (3, 7), (40, 3)])
def test_fingerprints_match_brute_force(spark, k, window):
    rng = random.Random(k)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, n, "a b") for n in range(110)),
        random_text(rng, 30_000 // k),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    result = fingerprint_documents(documents(spark, rows), k=k, window=window).collect()
    assert len(result) == len(rows) and keeps_extra_columns(result)
    for row in result:
        assert list(map(tuple, row.fingerprints)) == brute_force_winnow(
            words(row.text), k, window
        )


def test_shared_passage_at_guarantee_threshold_yields_aligned_fingerprint(spark):
    rng, rows = random.Random(1), []
    for shift in range(40):
        passage = random_text(rng, 5 + 8 - 1)
        rows.append(
            (
                shift,
                f"{random_text(rng, 20)} {passage} {random_text(rng, 9)}",
                f"{random_text(rng, 20 + shift)} {passage.upper()}",
            )
        )
    pairs = table(spark, rows, "shift int, left string, right string")
    for row in fingerprint_documents(
        fingerprint_documents(pairs, "left", "left"), "right", "right"
    ).collect():
        assert {
            (pos + row.shift, value) for pos, value in row.left if 20 <= pos < 28
        } & set(map(tuple, row.right))


def test_jaccard_similarity(spark):
    rows = [
        ("a b c d", "b c d e", 0.6),
        ("a a", "A", 1.0),
        ("a", None, 0.0),
        ("", None, 1.0),
    ]
    pairs = table(spark, rows, "left string, right string, expected double")
    for side in ("left", "right"):
        pairs = fingerprint_documents(pairs, side, side, k=1, window=1)
    assert pairs.filter(
        jaccard_similarity(F.col("left"), F.col("right")) == F.col("expected")
    ).count() == len(rows)


def test_handles_long_text_in_linear_time_and_empty_table(spark):
    sizes = fingerprint_documents(documents(spark, [(1, "a " * 500_000)])).select(
        F.size("fingerprints")
    )
    assert sizes.first()[0] == 500_000 - 11
    assert fingerprint_documents(documents(spark, [])).collect() == []
