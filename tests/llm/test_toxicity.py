import pickle
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tarmac.llm import convnet
from tarmac.llm.queries import toxicity_scores
from tarmac.llm.sampling import SampleBounds
from tarmac.llm.toxicity import ToxicityModel, calibrate_thresholds, fit_toxicity_model
from tests.llm.corpus import documents, keeps_extra_columns, random_text, table

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic words.
INSULTS = ["grobnik", "Snarfwit", "plözz"]
SMALL_NET = convnet.ConvNetSettings(hash_bits=16)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            f"{random_text(rng, 30)} {rng.choice(INSULTS) * (i % 4 == 0)} {random_text(rng, 30)}",
            "en",
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(403)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    docs = documents(spark, [*rows, rows[0], (401, None, None), (402, "", None)])
    return fit_toxicity_model(
        docs, table(spark, labels, LABELS_SCHEMA), settings=SMALL_NET
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net, _ = convnet._init_network(
        convnet.ConvNetSettings(hash_bits=6, filters_per_width=2), rng
    )
    net = convnet.ConvNet(
        **{name: rng.normal(0, 0.3, value.shape) for name, value in vars(net).items()}
    )
    texts = pa.array(["one two three four five", "six seven"])
    labels = np.array([1, 0])
    weights = np.array([0.3, 0.7])
    dense_grads, row_indices, row_grads = net.gradients(
        *convnet._hash_words(texts, 64), labels, weights
    )
    np.add.at(embedding_grads := np.zeros_like(net.embeddings), row_indices, row_grads)

    def compute_loss():
        return -weights @ np.log(np.abs(1 - labels - net.predict(texts).to_numpy()))

    for name, gradient in (dense_grads | {"embeddings": embedding_grads}).items():
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        setattr(net, name, getattr(net, name) + perturbation)
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_wider_filters_learn_word_order():
    rng = random.Random(1)
    texts = pa.array(
        f"{random_text(rng, 8)} {('lost get', 'get lost')[i % 2]} {random_text(rng, 8)}"
        for i in range(800)
    )
    labels = np.arange(800) % 2
    net = convnet.train_convnet(texts[:600], labels[:600], np.ones(600), SMALL_NET)
    assert np.mean((net.predict(texts[600:]).to_numpy() >= 0.5) == labels[600:]) > 0.95


def test_pickled_network_is_compact_and_round_trips(model):
    serialized = pickle.dumps(model.network)
    assert len(serialized) < model.network.embeddings.nbytes / 4
    np.testing.assert_equal(vars(pickle.loads(serialized)), vars(model.network))


def test_saved_model_round_trips_and_is_not_overwritten(spark, model, tmp_path):
    model.save(spark, model_dir := str(tmp_path / "model [1]"))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, model_dir)
    loaded = ToxicityModel.load(spark, model_dir)
    np.testing.assert_equal(vars(loaded.network), vars(model.network))
    assert dict(loaded.thresholds.collect()) == dict(model.thresholds.collect())


def test_screening_covers_full_text_and_edge_case_rows(spark, model):
    clean_text = random_text(random.Random(9), 200_000)
    rows = [
        (1, clean_text, "en"),
        (2, f"{clean_text} «GROBNIK»", "en"),
        (3, None, None),
        (4, "", "xx"),
        (None, "plözz", None),
    ]
    docs = documents(spark, [*rows, rows[3]])
    screened = model.screen(docs).collect()
    assert len(screened) == 6 and keeps_extra_columns(screened)
    scores = {row.doc_id: row.score for row in screened}
    assert 0 < scores[3] == scores[4] < 0.5
    assert {row.doc_id for row in screened if row.rejected} == {2, None}

    docs = docs.withColumnRenamed("hash", "score")
    non_toxic_docs = model.drop_toxic(docs)
    assert non_toxic_docs.columns == docs.columns
    assert sorted(map(tuple, non_toxic_docs.select("doc_id", "score").collect())) == [
        (i, "hash") for i in (1, 3, 4, 4)
    ]


def test_thresholds_are_calibrated_per_language(spark, model, either_join):
    scored = [
        ("de", 0, 0.705),
        ("de", 1, 0.9),
        (None, 0, 0.1),
        (None, 1, 0.305),
        ("en", 0, 0.1),
        ("en", 1, 1.0),
    ] * 20
    thresholds = calibrate_thresholds(
        table(
            spark, [*scored, ("rare", 0, 0.9)], "lang string, label int, score double"
        )
    )
    assert dict(thresholds.collect()) == {"de": 0.71, None: 0.3, "en": 0.5, "rare": 0.5}
    docs = documents(spark, [(1, "ka", "de"), (2, "ka", None), (3, "ka", "unseen")])
    screened = ToxicityModel(model.network, thresholds).screen(docs).collect()
    assert {row.doc_id: row.threshold for row in screened} == {1: 0.71, 2: 0.3, 3: 0.5}


def test_model_fitted_without_labels_rejects_no_documents(spark):
    untrained = fit_toxicity_model(
        documents(spark, []), table(spark, [], LABELS_SCHEMA), settings=SMALL_NET
    )
    assert [
        row.rejected
        for row in untrained.screen(documents(spark, [(1, "grobnik")])).collect()
    ] == [False]
    assert untrained.screen(documents(spark, [])).collect() == []


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    df = table(
        spark,
        [(f"text {i:05}", int(i < 40)) for i in range(5000)],
        "text string, label int",
    )
    bounds = SampleBounds(max_rows=200)
    sample = bounds.collect(bounds.draw(df, by="text"))
    assert sample.equals(bounds.collect(bounds.draw(df.repartition(5), by="text")))
    assert sum(sample["label"].to_pylist()) == 40 and 110 < sample.num_rows <= 200
    assert (
        SampleBounds(max_bytes=255).collect(bounds.draw(df, by="text")).num_rows == 25
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir, duck):
    labels = dict(duck.sql("SELECT doc_id, toxic FROM labels").fetchall())
    rows = toxicity_scores(spark, data_dir).collect()
    assert len(rows) == duck.sql("SELECT count(*) FROM documents").fetchall()[0][0]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted == label for predicted, label in outcomes]) > 0.93
    assert np.mean([predicted for predicted, label in outcomes if label]) > 0.6
