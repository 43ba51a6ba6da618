"""Tests for toxicity scoring. All insults and surrounding sentences are synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from queuemill.llm.jobs import rate_toxicity
from queuemill.llm.string_kernel import SubsequenceKernel
from queuemill.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from queuemill.sources.tables import read_table
from tests.llm.support import documents, make_edge_case_rows, prose, words
from tests.support import as_multiset, make_df, collect_rows

INSULTS = ["nitwit", "dimwitted", "blockhead", "scoundrel"]
LABELS = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def machine(spark):
    rng = random.Random(0)
    examples = [(prose(rng, 1), 0) for _ in range(600)]
    examples += [
        (" ".join([*words(rng, 4), word, *words(rng, 4)]), 1) for word in INSULTS * 15
    ]
    # Near-duplicates of one toxic text: the model must not learn its benign words as toxic.
    examples += [
        (f"Gardeners fetch water. You nitwit {word}.", 1) for word in words(rng, 40)
    ]
    texts, labels = zip(*examples)
    docs_df = documents(
        spark, [*enumerate(texts), (None, "x"), (-1, None), (-2, "y"), (0, texts[0])]
    )
    edge_case_labels = [(None, 1), (-1, 1), (-2, None), (0, 0), (-3, 1)]
    labels = make_df(spark, [*enumerate(labels), *edge_case_labels], LABELS)
    return train_toxicity(docs_df, labels, TrainingConfig(landmarks=128))


def verdicts(spark, model, texts) -> list[int]:
    scores_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.predicted for row in sorted(collect_rows(scores_df))]


def test_kernel_matches_brute_force_subsequence_sum():
    kernel = SubsequenceKernel()

    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for length in kernel.lengths:
            for indices in itertools.combinations(range(len(padded)), length):
                if (gap := indices[-1] - indices[0] + 1 - length) <= kernel.max_gap:
                    weights["".join(padded[i] for i in indices)] += kernel.decay**gap
        return weights

    def cosine(a: Counter, b: Counter) -> float:
        return (
            sum(a[key] * b[key] for key in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )

    sample = ["a", "nitwit", "niitwit", "twit", "ssssssss", "größe", "漢字", "x" * 32]
    expected = [
        [cosine(extract_features(a), extract_features(b)) for b in sample[1:]]
        for a in sample
    ]
    assert kernel.matrix(sample, sample[1:]) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_detects_obfuscated_insults(spark, machine):
    obfuscated = ["NITWIT!", "n.i.t.w.i.t", "b l o c k h e a d", "sco0undrel"]
    obfuscated += ["blocxkhead", "dimwiitted"]
    assert (
        verdicts(spark, machine, [f"Bake {word} limo." for word in obfuscated])
        == [1] * 6
    )


def test_passes_clean_texts_and_flags_single_insult_in_long_text(spark, machine):
    long_text = prose(random.Random(1), 20_000)
    texts = [
        long_text,
        "Gardeners fetch water.",
        "z" * 100_000,
        f"{long_text} Scoundrel.",
    ]
    assert verdicts(spark, machine, texts) == [0, 0, 0, 1]


def test_scores_edge_case_rows(spark, machine):
    rows = make_edge_case_rows("Bake limo.")
    scores = collect_rows(score_toxicity(documents(spark, rows), machine))
    assert as_multiset(row[:1] for row in scores) == as_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scores)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    untrained_model = train_toxicity(empty_df, make_df(spark, [], LABELS))
    assert collect_rows(score_toxicity(empty_df, untrained_model)) == []
    assert verdicts(spark, untrained_model, ["nitwit", None]) == [0, 0]


def test_held_out_recall_and_false_positive_rate(spark, data_dirs):
    labels_df = read_table(spark, data_dirs["large"], "labels")
    scored_df = (
        rate_toxicity(spark, data_dirs["large"])
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = as_multiset(scored_df.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
