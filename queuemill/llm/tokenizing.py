"""Compute ``tokenizers`` token IDs at a fraction of the cost of encoding whole texts.

With the standard byte-level pre-tokenizer, tokens never cross certain boundaries. Texts are split
at those boundaries and each distinct segment is encoded once. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from queuemill.llm.batches import SegmentMapper, byte_pairs

_SEGMENTS_PER_CALL = 128

# A word of Latin, Greek or Cyrillic letters, which the standard pre-tokenizer does not split.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+")
# The token for the NUL byte in a byte-level vocabulary.
_NUL_TOKEN = "Ā"


def fast_tokenizer(tokenizer_json: str) -> SegmentMapper:
    """Build a mapper from an array of texts to token IDs, given a JSON-serialized tokenizer."""
    # Spark allocates one core per task, so the library must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoders = [partial(_encode_any, tokenizer)] * 2
    is_standard = _has_standard_split(config)
    if is_standard and _can_skip_split(config, tokenizer):
        unsplit = Tokenizer(tokenizer.model)
        unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        encoders[True] = partial(_encode_words, unsplit)

    def encode(segments: list[str]) -> list[bytes]:
        results = np.array(segments, object)
        is_plain = np.fromiter(
            map(_PLAIN_WORD_PATTERN.fullmatch, segments), bool, len(segments)
        )
        for encoder_index, encoder in enumerate(encoders):
            indices = np.flatnonzero(is_plain == encoder_index)
            for start in range(0, len(indices), _SEGMENTS_PER_CALL):
                batch_indices = indices[start : start + _SEGMENTS_PER_CALL]
                results[batch_indices] = encoder(results[batch_indices].tolist())
        return results.tolist()

    no_boundaries = partial(byte_pairs, np.zeros((256, 256), bool))
    return SegmentMapper(
        _make_boundary_detector(config) if is_standard else no_boundaries,
        encode,
        np.int32,
    )


def _make_boundary_detector(config: dict) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that finds segment boundaries.

    Boundaries fall between a word and punctuation, before whitespace, and after a single newline.
    """
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    is_letter, ends_token, ends_newline = np.zeros((3, 256, 256), bool)
    for letter in filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(0x80, 0x800))):
        is_letter[tuple(letter.encode())] = True
    ends_token[np.ix_(alphanumeric + punctuation, list(b" \t\r\n"))] = True
    ends_token[np.ix_(alphanumeric, punctuation)] = True
    ends_newline[ord("\n"), alphanumeric] = True

    def mask_two_byte_letters(data: np.ndarray) -> np.ndarray:
        """Return a copy with the second byte of each two-byte letter replaced by ``a``."""
        masked = data.copy()
        masked[1:][byte_pairs(is_letter, data)] = ord("a")
        return masked

    for token in config["added_tokens"]:
        content = mask_two_byte_letters(
            np.frombuffer(token["content"].encode(), np.uint8)
        )
        ends_token[content[:-1], content[1:]] = ends_newline[
            content[:-1], content[1:]
        ] = False

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        is_boundary = byte_pairs(ends_token, mask_two_byte_letters(data))
        newlines = np.flatnonzero(is_boundary[:-1] & (data[1:-1] == ord("\n"))) + 1
        is_boundary[newlines] = ends_newline[ord("\n"), data[newlines + 1]]
        return is_boundary

    return find_boundaries


def _has_standard_split(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    strips_whitespace = any(
        token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or strips_whitespace
    )


def _can_skip_split(config: dict, tokenizer: Tokenizer) -> bool:
    """Return whether a plain word's IDs depend only on BPE merges and no merge includes NUL."""
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        "merges" in model
        and not any(map(model.get, unsupported_options))
        and not any(
            _PLAIN_WORD_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and [token for token in tokenizer.get_vocab() if _NUL_TOKEN in token]
        == [_NUL_TOKEN]
    )


def _encode_any(tokenizer: Tokenizer, segments: Sequence[str]) -> list[bytes]:
    encoding = tokenizer.encode(
        segments, is_pretokenized=True, add_special_tokens=False
    )
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(segments) + 1))
    return _slice_packed_ids(
        np.array(encoding.ids, np.int32), offsets[:-1], offsets[1:]
    )


def _encode_words(unsplit: Tokenizer, words: Sequence[str]) -> list[bytes]:
    """Encode plain words as one NUL-delimited string to avoid the cost of regex splitting."""
    [encoding] = unsplit.encode_batch_fast(
        ["\0".join([*words, ""])], add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.int32)
    ends = np.flatnonzero(ids == unsplit.token_to_id(_NUL_TOKEN))
    return _slice_packed_ids(ids, np.append(0, ends[:-1] + 1), ends)


def _slice_packed_ids(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    packed, size = ids.tobytes(), ids.itemsize
    return [
        packed[lo:hi]
        for lo, hi in zip((starts * size).tolist(), (ends * size).tolist())
    ]
