"""SentencePiece encoding (unigram Viterbi search) and decoding.

Text is segmented into the pieces with the highest total log score. Out-of-vocabulary characters
fall back to their UTF-8 bytes. Text is not normalised, so decoding is lossless.
"""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.double_array import NO_VALUE, DoubleArrayTrie
from tarmac.llm.relations import unique_column_name
from tarmac.llm.slabs import (
    to_code_points,
    iter_batches,
    map_batches,
    sizes_to_offsets,
    pad_texts,
    to_utf8_buffers,
)

WHITESPACE_MARKER = "▁"

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
# Each distinct word is encoded once per batch, so large batches are more efficient.
_ENCODING_BATCH_SIZE = 1 << 22
_SPACE = ord(" ")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class UnigramModel:
    """Unigram tokenizer. ``scores`` and ``surfaces`` are indexed by piece id; ``NO_VALUE`` maps to a final -inf score."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    prefix: str
    pieces_span_words: bool

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        is_empty = pc.equal(texts.fill_null(""), "")
        data, text_offsets = to_utf8_buffers(
            pc.if_else(is_empty, "", pad_texts(texts, self.prefix))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.pieces_span_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()

        ids_by_distinct_word = pa.chunked_array(
            [self._encode_words(batch) for batch in iter_batches(words.dictionary)],
            _TOKEN_IDS_TYPE,
        )
        ids_by_word = ids_by_distinct_word.combine_chunks().take(words.indices)
        offsets = ids_by_word.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(
            offsets, ids_by_word.values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        pieces = pa.LargeListArray.from_arrays(
            offsets, self.surfaces.take(ids), mask=id_lists.is_null()
        )
        joined = pc.binary_join(pieces, b"").to_pylist()
        texts = [
            (
                data
                if data is None
                else data.decode(errors="replace").removeprefix(self.prefix)
            )
            for data in joined
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points, offsets = to_code_points(words)
        lattice, boundaries = self._lattice(
            code_points, np.repeat(offsets[1:], np.diff(offsets))
        )
        piece_ends, ids = _viterbi_search(lattice, self.scores, boundaries)

        is_unknown = ids == self.unknown_id
        unknown_code_points = code_points[piece_ends[is_unknown]]
        sizes = np.ones(len(ids), np.int64)
        sizes[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, side="right"
        )
        ids = np.repeat(ids, sizes)
        fallback_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.unknown_id] = self.byte_ids[fallback_bytes]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes)[np.searchsorted(piece_ends, offsets)], ids
        )

    def _lattice(
        self, code_points: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a lattice of piece ids by end position and length, and the boundaries that no piece spans."""
        matches = list(self.trie.matches(code_points, limits))
        lattice = np.full((len(code_points), len(matches)), NO_VALUE, np.int32)
        lattice[:, 0] = self.unknown_id
        max_ends = np.arange(len(code_points))
        for end_offset, (starts, ids) in enumerate(matches):
            lattice[starts + end_offset, end_offset] = ids
            max_ends[starts] = starts + end_offset
        is_segment_end = np.maximum.accumulate(max_ends) == np.arange(len(code_points))
        return lattice, np.concatenate([[0], np.flatnonzero(is_segment_end) + 1])


def encode_documents(
    docs: DataFrame,
    model: UnigramModel,
    text_col: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column with the piece ids of each full text, without a shuffle.

    Null encodes to null and an empty text to an empty array. Ties between segmentations resolve to the longest
    final piece. A literal whitespace marker is encoded as bytes so that it does not decode to a space. Duplicate
    rows are preserved, and empty input returns no rows. An existing ``output`` column is overwritten.
    """
    return docs.withColumn(
        output,
        map_batches(
            F.make_valid_utf8(text_col),
            model.encode,
            "array<int>",
            _ENCODING_BATCH_SIZE,
        ),
    )


def decode_documents(
    df: DataFrame, model: UnigramModel, ids_col: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Add a column of decoded text, converting whitespace markers to spaces and removing the model's dummy prefix.

    Null decodes to null, and control pieces are skipped. Null or out-of-range ids decode as the unknown piece, and
    invalid UTF-8 bytes as U+FFFD. An existing ``output`` column is overwritten.
    """
    return df.withColumn(output, map_batches(F.col(ids_col), model.decode, "string"))


def encode_and_check(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Like ``encode_documents``, but also add ``round_trip``: whether decoding the ids restores the text."""

    def encode_and_check_batch(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        is_lossless = pc.equal(model.decode(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays(
            [ids, is_lossless], ["token_ids", "round_trip"]
        )

    encoding_col = unique_column_name(docs, "encoding")
    result_type = "struct<token_ids: array<int>, round_trip: boolean>"
    encoded = docs.withColumn(
        encoding_col,
        map_batches(
            F.make_valid_utf8("text"),
            encode_and_check_batch,
            result_type,
            _ENCODING_BATCH_SIZE,
        ),
    )
    return encoded.withColumns(
        {field: F.col(encoding_col)[field] for field in ("token_ids", "round_trip")}
    ).drop(encoding_col)


def load_model(path: str | None = None) -> UnigramModel:
    """Load a SentencePiece model with byte fallback, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR.

    Unigram scores are used unchanged. BPE models store integer ranks instead,
    which are converted to log probabilities using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = list(range(len(processor)))
    scores = np.array(processor.get_score(ids))
    if (scores == scores.round()).all():
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        scores = -np.log(ranks * (1 / ranks).sum())
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(processor.is_byte(byte_ids)):
        raise ValueError(f"{path} has no byte pieces to fall back on")
    is_special = np.any(
        [
            processor.is_byte(ids),
            processor.is_control(ids),
            processor.is_unknown(ids),
            processor.is_unused(ids),
        ],
        axis=0,
    )
    pieces = {i: processor.id_to_piece(i) for i in ids if not is_special[i]}
    return build_model(
        pieces, scores, byte_ids, processor.unk_id(), processor.normalize("a") != "a"
    )


def build_model(
    pieces: Mapping[int, str],
    scores: Sequence[float],
    byte_ids: Sequence[int],
    unknown_id: int,
    dummy_prefix: bool,
) -> UnigramModel:
    """Build a model from its normal pieces by id and the log scores of all ids. Unassigned ids are control pieces."""
    piece_to_id = {
        piece.replace(WHITESPACE_MARKER, " "): piece_id
        for piece_id, piece in pieces.items()
    }
    surfaces = {piece_id: piece.encode() for piece, piece_id in piece_to_id.items()}
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)} | {
        unknown_id: " ⁇ ".encode()
    }
    all_scores = np.append(scores, -np.inf)
    all_scores[unknown_id] = all_scores[list(pieces)].min(initial=0) - _UNKNOWN_PENALTY
    return UnigramModel(
        trie=DoubleArrayTrie.of(piece_to_id),
        scores=all_scores,
        surfaces=pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(scores))],
            pa.binary(),
        ),
        byte_ids=np.array(byte_ids, np.int32),
        unknown_id=unknown_id,
        prefix=" " if dummy_prefix else "",
        pieces_span_words=any(" " in piece.lstrip(" ") for piece in piece_to_id),
    )


def _viterbi_search(
    lattice: np.ndarray, scores: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a Viterbi search vectorised over all segments. Return each selected piece's last character index and id."""
    longest_first = np.argsort(-np.diff(boundaries), kind="stable")
    starts = boundaries[longest_first]
    ends = boundaries[longest_first + 1]
    active_counts = np.cumsum(np.bincount(ends - starts)[:0:-1])[::-1]
    # A segment of n characters has n + 1 scores, so its offset is shifted by the segment index.
    best_scores = np.zeros(len(lattice) + len(boundaries))
    score_offsets = starts + longest_first
    best_lookbacks = np.zeros(len(lattice), np.int32)
    all_lookbacks = np.arange(lattice.shape[1])
    for step, n_active in enumerate(active_counts.tolist()):
        lookbacks = all_lookbacks[: step + 1][::-1]
        positions = starts[:n_active] + step
        score_indices = score_offsets[:n_active] + step
        path_scores = best_scores.take(
            score_indices[:, None] - lookbacks
        ) + scores.take(lattice[positions, lookbacks[0] :: -1])
        best_paths = path_scores.argmax(axis=1)
        best_scores[score_indices + 1], best_lookbacks[positions] = (
            path_scores[np.arange(n_active), best_paths],
            lookbacks[best_paths],
        )

    is_piece_end = np.zeros(len(lattice), bool)
    while len(ends):
        is_piece_end[ends - 1] = True
        ends = ends - 1 - best_lookbacks[ends - 1]
        starts, ends = starts[ends > starts], ends[ends > starts]
    piece_ends = np.flatnonzero(is_piece_end)
    return piece_ends, lattice[piece_ends, best_lookbacks[piece_ends]]
