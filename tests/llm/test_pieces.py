from __future__ import annotations

import random
from functools import cache

import pytest
import sentencepiece

from queuemill.llm.corpus import tokenizer_file
from queuemill.llm.jobs import round_trip_pieces
from queuemill.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.support import documents, make_edge_case_rows, prose, load_documents
from tests.support import as_multiset, make_df, collect_rows


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def test_encoding_matches_sentencepiece_and_round_trips_on_sample_data(
    spark, data_dirs, library
):
    texts = dict(load_documents(spark, data_dirs["small"]))
    rows = collect_rows(round_trip_pieces(spark, data_dirs["small"]))
    assert {row.doc_id: row.decoded for row in rows} == texts
    assert all(row.ids == library.encode(texts[row.doc_id]) for row in rows)


def test_encoding_matches_sentencepiece_on_edge_cases(spark, library, model):
    rng = random.Random(0)
    fragments = [
        " ",
        " " * 7,
        "\n",
        "▁",
        "𒀀",
        "=",
        "-",
        *rng.sample(list(model.pieces.values()), 20),
    ]
    random_texts = ["".join(rng.choices(fragments, k=25)) for _ in range(500)]
    rows = make_edge_case_rows(
        prose(rng, 5000), "a" * 50_001, " " * 1000, *random_texts
    )
    encoded = collect_rows(
        encode_pieces(documents(spark, rows), model, decode_again=True)
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert as_multiset(
        (doc_id, tuple(ids), text) for doc_id, ids, text in encoded
    ) == as_multiset(
        (doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected
    )


def test_unigram_model_finds_highest_scoring_segmentation(spark):
    rng = random.Random(1)
    vocab = {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)} | set(
        "abc"
    )
    pieces = dict(enumerate(sorted(vocab), 1))
    scores = {piece_id: -rng.uniform(1, 9) for piece_id in pieces}

    @cache
    def best_score(text: str) -> float:
        prefix_ids = [
            piece_id for piece_id, piece in pieces.items() if text.startswith(piece)
        ]
        return max(
            (scores[n] + best_score(text[len(pieces[n]) :]) for n in prefix_ids),
            default=0,
        )

    rows = [(n, "".join(rng.choices("abc", k=30))) for n in range(100)]
    unigram = PieceModel(pieces, scores, len(pieces) + 1)
    encoded = dict(
        collect_rows(encode_pieces(documents(spark, [*rows, (-1, "a?")]), unigram))
    )
    for doc_id, text in rows:
        assert "".join(map(pieces.get, encoded[doc_id])) == text
        assert sum(map(scores.get, encoded[doc_id])) == pytest.approx(best_score(text))
    assert encoded[-1] == [1, unigram.unknown_id]


def test_decodes_special_null_and_out_of_range_ids(spark, library, model):
    valid_ids = [
        [],
        [0, 1, 261, 2, 200, 200, 261],
        [35, 261],
        [1, 261],
        [229, 133, 261],
        [2],
    ]
    rows = [*enumerate(valid_ids), (7, None), (None, [261, None, -1, 2**40])]
    decoded_df = decode_pieces(
        make_df(spark, rows, "doc_id BIGINT, ids ARRAY<BIGINT>"), model
    )
    expected = dict(enumerate(map(library.decode, valid_ids))) | {
        7: "",
        None: "t ⁇  ⁇  ⁇ ",
    }
    assert dict(collect_rows(decoded_df.coalesce(1))) == expected


def test_empty_input_returns_no_rows(spark, model):
    assert (
        collect_rows(decode_pieces(encode_pieces(documents(spark, []), model), model))
        == []
    )
