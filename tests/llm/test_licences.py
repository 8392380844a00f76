import random
from collections import Counter

import pytest

from tarmac.llm.licence_templates import TEMPLATES, LicenceTemplate
from tarmac.llm.licences import scan_licences
from tarmac.llm.queries import licence_mentions
from tests.llm.corpus import documents, random_text, words

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def reference_result(text):
    tokens = words(text)
    matches = [
        (pos, label)
        for pos in range(len(tokens))
        for label, phrase in PHRASES.items()
        if tokens[pos : pos + len(phrase)] == phrase
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(tokens),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def test_query_finds_all_licence_name_occurrences(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = [
        "MIT",
        "mit",
        "License",
        "license,",
        "Apache",
        "General\nPublic",
        "public",
        "licenseé",
        "_",
        "x",
    ]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(300)
    ]
    texts += [
        None,
        "",
        "license",
        "mit license " * 3000,
        f"{random_text(rng, 100_000)} Apache-License",
    ]
    rows = [
        *enumerate(texts),
        (None, "MIT license"),
        (303, texts[303]),
        (303, "apache license"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = licence_mentions(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in result) == Counter(
        (doc_id, *reference_result(text)) for doc_id, text in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in result
    )


def test_every_template_matches_when_embedded_in_text(spark):
    rng = random.Random(1)
    rows = [
        (i, f"{random_text(rng, 30)} {template.text.upper()} {random_text(rng, 5)}")
        for i, template in enumerate(TEMPLATES)
    ]
    for row in scan_licences(documents(spark, rows)).collect():
        template = TEMPLATES[row.doc_id]
        key_phrase_start = 30 + len(words(template.text.partition("[")[0]))
        assert (key_phrase_start, row.doc_id, template.label, 1.0) in map(
            tuple, row.matches
        )


def test_match_requires_key_phrases_in_order_and_within_max_gap(spark):
    # Synthetic licence template.
    template = LicenceTemplate(
        "tea",
        "you may [brew this tea] under zesty quirky vexing terms if you [share the pot]",
    )
    texts = {
        "exact": "you may brew this tea under zesty quirky vexing terms if you share the pot",
        "reworded": "brew this tea under zesty and quirky terms, but only if you share the pot",
        "altered key phrase": "you may brew this tea under zesty quirky vexing terms if you share no pot",
        "too far apart": "brew this tea under zesty quirky vexing terms if you a b c d e share the pot",
        "other order": "share the pot under zesty quirky vexing terms if you brew this tea",
        "common words": "you may brew this tea under terms if share the cup or pot",
    }
    rows = scan_licences(
        documents(spark, list(enumerate(texts.values()))), [template]
    ).collect()
    scores = {
        list(texts)[row.doc_id]: match.score for row in rows for match in row.matches
    }
    assert (
        scores.keys() == {"exact", "reworded"}
        and 0.4 < scores["reworded"] < scores["exact"] == 1
    )


def test_accepts_empty_table_and_rejects_template_without_key_phrases(spark):
    assert scan_licences(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrases"):
        scan_licences(documents(spark, []), [LicenceTemplate("vague", "anything goes")])
