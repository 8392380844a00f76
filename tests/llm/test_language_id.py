import random
from dataclasses import asdict

import numpy as np
import pytest

from tarmac.llm.language_id import LanguageModel, fit_language_model
from tarmac.llm.queries import predicted_languages
from tarmac.llm.svm import SparseRows, train_svm
from tests.llm.corpus import documents, keeps_extra_columns, random_text

# Synthetic languages. The three closely related ones differ in only one of their eight syllables.
SYLLABLES = {
    "da": "sk en er de og ik ti øj",
    "nb-NO": "sk en er de og ik ti øy",
    "sv": "sk en er de og ik ti öj",
    "es": "la os ci ón ue ar es ño",
    "pt": "la os ci ão ue ar es nh",
    "tlh": "ка ло ми не ру са",
}


def make_samples(seed, n_texts, n_words):
    rng = random.Random(seed)
    return [
        (i, random_text(rng, n_words, SYLLABLES[lang]), lang)
        for i, lang in enumerate(list(SYLLABLES) * n_texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, None, "es"), (1, "12 34", "xx"), (2, "no language", None)]
    return fit_language_model(documents(spark, make_samples(0, 60, 40) + edge_cases))


def test_pairwise_classifiers_are_trained_only_within_language_families(model):
    classifier_counts = {
        tuple(family.languages): len(family.duels) for family in model.families
    }
    assert classifier_counts == {("da", "nb-NO", "sv"): 3, ("es", "pt"): 1, ("tlh",): 0}


def test_distinguishes_similar_languages_on_unseen_texts(spark, model):
    rows = model.identify(documents(spark, make_samples(1, 50, 30))).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    assert all(0 <= row.score <= 1 for row in rows) and keeps_extra_columns(rows)


def test_model_save_load_round_trip(spark, model, tmp_path):
    for name, saved in {"fitted": model, "empty": LanguageModel([])}.items():
        saved.save(spark, f"{tmp_path}/{name}")
        np.testing.assert_equal(
            asdict(LanguageModel.load(spark, f"{tmp_path}/{name}")), asdict(saved)
        )


def test_load_rejects_non_model_table(spark, tmp_path):
    documents(spark, [(1, "hola")]).write.parquet(f"{tmp_path}/docs")
    with pytest.raises(ValueError, match="holds no language model"):
        LanguageModel.load(spark, f"{tmp_path}/docs")


def test_edge_case_rows(spark, model):
    rng = random.Random(2)
    mostly_swedish = f"{random_text(rng, 2_000, SYLLABLES['es'])} {random_text(rng, 300_000, SYLLABLES['sv'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 😀"),
        (4, mostly_swedish),
        (None, "КАЛО"),
        (2, ""),
    ]
    result = model.identify(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    assert {row.doc_id: row.lang_pred for row in result} == {
        1: "und",
        2: "und",
        3: "und",
        4: "sv",
        None: "tlh",
    }
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result)
    assert model.identify(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("training", "expected"), [([], ("und", 0.0)), ([(1, "hola", "es")], ("es", 1.0))]
)
def test_fit_with_zero_or_one_language(spark, training, expected):
    predictions = fit_language_model(documents(spark, training)).identify(
        documents(spark, [(1, "any text")])
    )
    assert tuple(predictions.select("lang_pred", "score").first()) == expected


def test_svm_maximizes_margin():
    rows = SparseRows(np.array([0, 1, 2]), np.array([0, 1]), np.ones(2, np.float32))
    svm = train_svm(rows.split(), np.array([True, False]), 2, cost=10, tolerance=1e-5)
    assert svm.margins(rows) == pytest.approx([1, -1], abs=1e-3)


def test_query_is_accurate_on_held_out_documents(spark, data_dir, duck):
    languages = dict(duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = predicted_languages(spark, data_dir).collect()
    assert len(rows) == len(languages)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.95
    )
