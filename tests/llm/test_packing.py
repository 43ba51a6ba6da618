from __future__ import annotations

import math
import random
import struct
import zlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from queuemill.llm.corpus import tokenizer_file
from queuemill.llm.jobs import plan_sequences
from queuemill.llm.packing import OpenBins, assemble_sequences, pack_documents
from tests.llm.support import documents, make_edge_case_rows, prose, load_documents
from tests.support import as_multiset, physical_plan, collect_rows


def expected_pieces(rows, capacity, tokenizer_name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, end in enumerate(end_offsets):
            piece_tokens = ids[max(0, end - capacity) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            yield doc_id, piece_index, end - len(piece_tokens), len(
                piece_tokens
            ), checksum


def sequence_lengths(pieces, capacity) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_bin_matches_linear_search(case):
    capacity, lengths = case
    bins, free_space = OpenBins(capacity), []
    for length in lengths:
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        bin_index, offset = bins.place(length)
        free_space += [capacity] * (bin_index == len(free_space))
        assert free_space[bin_index] == best_fit == capacity - offset
        free_space[bin_index] -= length


def test_token_ids_match_tokenizer_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [*"aZ7  \n\n\t'.é×ж\xa0\x1c\0", "'s", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    rows = make_edge_case_rows(prose(rng, 5000), "x" * 5000, *random_texts)
    packed_df = pack_documents(
        documents(spark, rows), capacity=64, documents_per_shard=100
    )
    pieces = collect_rows(packed_df)
    assert as_multiset(piece[:5] for piece in pieces) == as_multiset(
        expected_pieces(rows, 64)
    )
    sequence_lengths(pieces, 64)

    sequences = dict(collect_rows(assemble_sequences(packed_df)))
    for piece in pieces:
        assert sequences[piece.sequence_id][piece.offset :][: piece.length] == piece.ids


def test_other_tokenizer_types_encode_unsplit_text(spark):
    rows = make_edge_case_rows("It's  a Test, isn't it?")
    tokenizer_name = "word_bpe_49k.json"
    pieces = collect_rows(
        pack_documents(
            documents(spark, rows), tokenizer_file(tokenizer_name), capacity=4
        )
    )
    assert as_multiset(piece[:5] for piece in pieces) == as_multiset(
        expected_pieces(rows, 4, tokenizer_name)
    )


def test_packs_sample_data_near_optimally_with_one_shuffle(spark, data_dirs):
    packed_df = plan_sequences(spark, data_dirs["small"])
    assert physical_plan(packed_df).count("Exchange") == 1
    pieces = collect_rows(packed_df)
    rows = load_documents(spark, data_dirs["small"])
    assert as_multiset(piece[:5] for piece in pieces) == as_multiset(
        expected_pieces(rows, 2048)
    )
    lengths = sequence_lengths(pieces, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_empty_input_returns_no_pieces(spark):
    assert collect_rows(pack_documents(documents(spark, []))) == []
