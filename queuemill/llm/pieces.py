"""Encoding and decoding text with a SentencePiece vocabulary.

An Aho-Corasick automaton over the pieces scans each text once. At each position, its output links
list the pieces that end there, and a Viterbi step uses them to update the position's best score.

This is sufficient for unigram models. In BPE models the scores are merge ranks, and the path with
the best total rank is not the segmentation that a language model was trained on. For BPE, the
lattice keeps only edges consistent with the merges: a piece may follow another if running BPE on
their concatenation yields exactly those two pieces. The remaining path is the BPE segmentation.
"""

from __future__ import annotations

import itertools
import math
import re
from array import array
from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from queuemill.llm.batches import (
    SegmentMapper,
    BatchTransform,
    byte_pairs,
    map_batches,
    get_bytes_and_offsets,
)
from queuemill.llm.corpus import tokenizer_file, sanitize_text

# SentencePiece's whitespace marker, and the decoded text and score penalty of the unknown piece.
_SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_NO_PIECE = -1
_PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with ``pieces`` and ``scores`` keyed by id. Pieces use literal spaces.

    ``byte_ids`` are the 256 byte-fallback pieces for out-of-vocabulary characters, which otherwise
    map to ``unknown_id``. Other ids below ``size`` are control pieces, which have no text.
    """

    pieces: Mapping[int, str]
    scores: Mapping[int, float]
    size: int
    unknown_id: int = 0
    byte_ids: tuple[int, ...] = ()
    follows_merges: bool = False
    normalize: Callable[[str], str] = str

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a ``.model`` file, treating it as a BPE model if all scores are integers."""
        with open(path or tokenizer_file("piece_bpe_32k.model"), "rb") as file:
            processor = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        ids = range(processor.get_piece_size())
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {piece_id: processor.get_score(piece_id) for piece_id in normal_ids}
        return cls(
            pieces={
                piece_id: processor.id_to_piece(piece_id).replace(_SPACE, " ")
                for piece_id in normal_ids
            },
            scores=scores,
            size=len(ids),
            unknown_id=processor.unk_id(),
            byte_ids=tuple(filter(processor.is_byte, ids)),
            follows_merges=all(score.is_integer() for score in scores.values()),
            normalize=lambda text: processor.normalize(text).replace(_SPACE, " "),
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the piece ``ids`` of each row's text, without a shuffle.

    ``decode_again`` adds ``decoded``, the round-tripped text. A null or empty text has no ids.
    Ties between paths are broken in favour of the longer final piece. Duplicate rows and rows
    with a null ``doc_id`` are encoded normally.

    Texts may be any length, other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded STRING" if decode_again else ""
    )
    texts = docs.select("doc_id", sanitize_text())
    return map_batches(texts, partial(_make_encoder, model, decode_again), schema)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``, without a shuffle.

    A null array decodes to an empty string. Null or out-of-vocabulary ids decode as the unknown
    piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    def make_decoder() -> BatchTransform:
        decode = _PieceDecoder(model)
        return lambda batch: {"doc_id": batch["doc_id"], "text": decode(batch["ids"])}

    ids = coalesce(col("ids"), F.array()).cast("array<bigint>").alias("ids")
    return map_batches(
        encoded.select("doc_id", ids), make_decoder, "doc_id BIGINT, text STRING"
    )


def _make_encoder(model: PieceModel, decode_again: bool) -> BatchTransform:
    # It is safe to split between two bytes that are never adjacent within a piece.
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    adjacent_pairs = {
        pair
        for text in model.pieces.values()
        for pair in itertools.pairwise(text.encode())
    }
    for pair in adjacent_pairs:
        can_split[pair] = False
    encode_segments = partial(map, _Lattice(model).best_path)
    tokenize = SegmentMapper(partial(byte_pairs, can_split), encode_segments, np.int32)
    decode = _PieceDecoder(model)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        normalized = [model.normalize(text) for text in batch["text"].to_pylist()]
        flat_ids, offsets = tokenize(pa.array(normalized, pa.large_string()))
        ids = pa.ListArray.from_arrays(offsets, flat_ids)
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "decoded": decode_again and decode(ids),
        }

    return encode_batch


class _AhoCorasickAutomaton:
    """A trie of the pieces with failure links and output links.

    ``longest[state]`` is the longest piece that ends at ``state``, and the output link
    ``shorter[piece_id]`` is the next longest.
    """

    def __init__(self, pieces: Mapping[int, str]):
        self.moves: list[dict[str, int]] = [{}]
        piece_by_state = {}
        for piece_id, text in pieces.items():
            state = 0
            for char in text:
                if char not in self.moves[state]:
                    self.moves[state][char] = len(self.moves)
                    self.moves.append({})
                state = self.moves[state][char]
            piece_by_state[state] = piece_id

        self.failure = [0] * len(self.moves)
        self.longest = [_NO_PIECE] * len(self.moves)
        self.shorter: dict[int, int] = {}
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, state in self.moves[parent].items():
                fallback = self.failure[parent]
                while fallback and char not in self.moves[fallback]:
                    fallback = self.failure[fallback]
                self.failure[state] = self.moves[fallback].get(char, 0) if parent else 0
                suffix_piece = self.longest[self.failure[state]]
                self.longest[state] = piece_by_state.get(state, suffix_piece)
                if state in piece_by_state:
                    self.shorter[piece_by_state[state]] = suffix_piece
                queue.append(state)


class _Lattice:
    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = _AhoCorasickAutomaton(model.pieces)
        self._score_of = {
            text: model.scores[piece_id] for piece_id, text in model.pieces.items()
        }
        self._lengths = {piece_id: len(text) for piece_id, text in model.pieces.items()}
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        is_valid_pair = partial(_survives_merging, model.pieces, self._score_of)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(is_valid_pair)

    def best_path(self, text: str) -> bytes:
        """Return the ids of the best segmentation, packed as 32-bit integers."""
        transitions = self._automaton.moves
        failure = self._automaton.failure
        longest = self._automaton.longest
        output_links = self._automaton.shorter
        scores = self._model.scores
        lengths = self._lengths
        may_follow = self._may_follow
        is_bpe = self._model.follows_merges
        vocabulary = self._score_of

        best_scores = [0.0]
        last_piece = [_NO_PIECE]
        state = 0
        for end, char in enumerate(text, 1):
            while state and char not in transitions[state]:
                state = failure[state]
            state = transitions[state].get(char, 0)
            best_score = (
                -math.inf
                if char in vocabulary
                else best_scores[-1] + self._unknown_score
            )
            best_piece, piece_id = _NO_PIECE, longest[state]
            while piece_id != _NO_PIECE:
                start = end - lengths[piece_id]
                score = best_scores[start] + scores[piece_id]
                if score > best_score and (
                    not is_bpe or may_follow(last_piece[start], piece_id)
                ):
                    best_score, best_piece = score, piece_id
                    if is_bpe:
                        break  # BPE allows only one edge into each position.
                piece_id = output_links[piece_id]
            best_scores.append(best_score)
            last_piece.append(best_piece)

        ids, end = array("i"), len(text)
        while end:
            if last_piece[end] == _NO_PIECE:
                end -= 1
                ids.extend(reversed(self._spell_unknown(text[end])))
            else:
                ids.append(last_piece[end])
                end -= lengths[last_piece[end]]
        return ids[::-1].tobytes()

    def _spell_unknown(self, char: str) -> list[int]:
        byte_ids = self._model.byte_ids
        return (
            [byte_ids[byte] for byte in char.encode()]
            if byte_ids
            else [self._model.unknown_id]
        )


def _survives_merging(
    pieces: Mapping[int, str], score_of: Mapping[str, float], left: int, right: int
) -> bool:
    expected = [pieces[piece_id] for piece_id in (left, right) if piece_id != _NO_PIECE]
    symbols = list("".join(expected))
    while len(symbols) > 1:
        merge_scores = [
            score_of.get(a + b, -math.inf) for a, b in itertools.pairwise(symbols)
        ]
        best_index = merge_scores.index(max(merge_scores))
        if merge_scores[best_index] == -math.inf:
            break
        symbols[best_index : best_index + 2] = [
            symbols[best_index] + symbols[best_index + 1]
        ]
    return symbols == expected


class _PieceDecoder:
    def __init__(self, model: PieceModel):
        texts = [
            model.pieces.get(piece_id, "").encode() for piece_id in range(model.size)
        ]
        # The leading space added by normalization is not part of the original text.
        adds_space = model.normalize("a").startswith(" ")
        self._has_added_space = np.array(
            [adds_space and text[:1] == b" " for text in texts]
        )
        texts[model.unknown_id] = _UNKNOWN_TEXT.encode()
        for byte, piece_id in enumerate(model.byte_ids):
            texts[piece_id] = bytes([byte])
        self._texts = pa.array(texts, pa.large_binary())
        self._unknown_id = model.unknown_id

    def __call__(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._texts)), ids, self._unknown_id)
        data, offsets = get_bytes_and_offsets(self._texts.take(ids))
        row_offsets = id_lists.offsets.to_numpy()
        texts = []
        for start, end in itertools.pairwise(
            offsets[row_offsets - row_offsets[0]].tolist()
        ):
            if (
                start < end
                and self._has_added_space[ids[offsets.searchsorted(start, "right") - 1]]
            ):
                start += 1
            texts.append(_decode_utf8(data[start:end].tobytes()))
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
