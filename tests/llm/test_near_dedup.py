from __future__ import annotations

import itertools
import random

from queuemill.llm.jobs import group_near_copies
from queuemill.llm.minhash import SimilarityConfig
from queuemill.llm.near_dedup import near_duplicate_groups
from tests.llm.support import documents, make_edge_case_rows, load_documents, words
from tests.support import as_multiset, collect_rows


def brute_force_near_dedup(rows, shingle_size: int):
    def get_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        return {tuple(tokens[start : start + shingle_size]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, x), (b, y) in itertools.combinations(shingle_sets, 2):
        overlap = len(x & y)
        if (
            overlap
            and None not in (a, b)
            and 100 * overlap >= 80 * (len(x) + len(y) - overlap)
        ):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return as_multiset(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(0)

    def mutate(tokens: list[str], num_edits: int) -> list[str]:
        replacements = dict(
            zip(rng.sample(range(len(tokens)), num_edits), words(rng, num_edits))
        )
        return [replacements.get(i, word) for i, word in enumerate(tokens)]

    base, stream, passage, long_text = (
        words(rng, size) for size in (150, 400, 80, 30_000)
    )
    variants = [mutate(base, rng.randint(0, 5)) for _ in range(150)]
    sliding_windows = [stream[start : start + 100] for start in range(0, 300, 9)]
    shared_prefix_texts = [passage + words(rng, rng.randint(5, 25)) for _ in range(40)]
    # The two slices share 80 and 79 of the full text's 100 shingles: at and below the threshold.
    full_text = words(rng, 104)
    boundary_texts = [full_text, full_text[:84], full_text[21:]]
    short_texts = [["Two", "words"], ["two\t", "WORDS"], ["É"], ["é"]]
    texts = [
        *variants,
        *sliding_windows,
        *shared_prefix_texts,
        *boundary_texts,
        *short_texts,
        long_text,
        mutate(long_text, 50),
    ]
    rng.shuffle(texts)
    rows = [*make_edge_case_rows(*map(" ".join, texts)), (None, " ".join(base))]
    assert as_multiset(
        near_duplicate_groups(documents(spark, rows), block_size=16)
    ) == brute_force_near_dedup(rows, 5)


def test_groups_match_brute_force_on_sample_data(spark, data_dirs):
    expected = brute_force_near_dedup(load_documents(spark, data_dirs["small"]), 4)
    assert as_multiset(group_near_copies(spark, data_dirs["small"])) == expected
    assert any(not is_canonical for *_, is_canonical in expected)


def test_min_collisions_scales_with_similarity_threshold():
    assert SimilarityConfig().least_collisions == 36
    assert SimilarityConfig(percent=100).least_collisions == 64
    assert SimilarityConfig(percent=1).least_collisions == 1


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []
