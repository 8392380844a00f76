"""Test that chunked text processing matches unchunked results and keeps peak memory low."""

import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarmac.llm import convnet, language_id, simhash, slabs
from tests.llm.corpus import random_text, no_deadline

RNG = np.random.default_rng(0)
SHAPED, _ = convnet._init_network(convnet.ConvNetSettings(hash_bits=8), RNG)
NETWORK = convnet.ConvNet(
    **{name: RNG.normal(0, 0.3, value.shape) for name, value in vars(SHAPED).items()}
)


def toxicity_scores(texts):
    return NETWORK.predict(texts).to_pylist()


def ngram_features(texts):
    return np.concatenate(
        list(vars(language_id._extract_ngram_features(texts)).values())
    ).tolist()


def fingerprint_bytes(texts):
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    fingerprints = [
        simhash._simhash(text, shingle_size)
        for text in encoded
        for shingle_size in (1, 4)
    ]
    return np.array(fingerprints, np.int64).view(np.uint8).tolist()


parametrize_kernels = pytest.mark.parametrize(
    "kernel", [toxicity_scores, ngram_features, fingerprint_bytes]
)


@parametrize_kernels
@no_deadline
@given(
    st.lists(st.none() | st.text("aBé😀 \n.", max_size=60), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_result_is_independent_of_chunk_size(kernel, texts, chunk_size):
    texts = pa.array(texts, pa.string())
    unchunked_result = kernel(texts)
    with patch.object(slabs, "PART_SIZE", chunk_size):
        assert kernel(texts) == pytest.approx(unchunked_result, rel=1e-12)


@parametrize_kernels
def test_peak_memory_is_a_small_multiple_of_text_size(kernel, monkeypatch):
    monkeypatch.setattr(slabs, "PART_SIZE", 1 << 12)
    texts = pa.array([random_text(random.Random(0), 200_000)])
    tracemalloc.start()
    try:
        kernel(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 12 * texts.nbytes
