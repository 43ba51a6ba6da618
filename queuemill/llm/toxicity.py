"""Toxicity scoring with a string-kernel SVM that is robust to obfuscated spellings.

The model is trained on labelled sentences, each a bag of words scored by its maximum word margin
(Andrews et al., "Support vector machines for multiple-instance learning", 2002). A document takes
the score of its most toxic sentence, so a single insult counts regardless of document length.

Normalization strips punctuation, symbols and digits and joins spaced-out letters before the
kernel is applied. The kernel itself handles inserted letters.
"""

from __future__ import annotations

import random
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    desc,
    exp,
    explode,
    length,
    lower,
    posexplode,
    regexp_replace,
    row_number,
    split,
    xxhash64,
)

from queuemill.llm.batches import SegmentMapper, BatchTransform, byte_pairs, map_batches
from queuemill.llm.corpus import broadcast_if_small, sanitize_text
from queuemill.llm.string_kernel import (
    MAX_WORD_LENGTH,
    KernelMachine,
    SubsequenceKernel,
    fit_kernel_machine,
)
from queuemill.sources.folders import materialize, materialized

_SENTENCE_END_PATTERN = r"[.!?] (?!\p{L}[.!?])|\n"
# Maps a margin of 1 (confidently toxic) to a score of 0.98.
_SCORE_SLOPE = 4.0
_PASSES = 4
_MIN_PROBABILITY = 0.2
_MIN_SUPPORT_TEXTS = 6
_MAX_AUGMENTED_WORDS = 1000


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The size limits apply regardless of the number of labelled documents.

    Training samples the ``max_texts`` labelled documents with the lowest ID hashes. It keeps the
    ``max_clean_words`` most frequent clean words and the top ``suspects_per_text`` candidate words
    per toxic document. ``cost`` is the SVM error penalty (C), and ``false_alarms`` is the maximum
    false positive rate on the clean training documents.
    """

    max_texts: int = 30_000
    max_clean_words: int = 300_000
    suspects_per_text: int = 32
    landmarks: int = 512
    cost: float = 30.0
    false_alarms: float = 0.01
    kernel: SubsequenceKernel = SubsequenceKernel()


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> KernelMachine:
    """Train a model from ``labels``, which sets ``toxic`` to 1 or 0 by ``doc_id`` for some ``docs``.

    Documents may have one or more sentences. Every sentence of a clean document is treated as
    clean. In a toxic document, a sentence is toxic if it contains a word that explains the label.
    Label rows with nulls are dropped, and duplicate labels for an ID resolve to the maximum. If
    there are no toxic sentences, the model classifies everything as clean.
    """
    labels_by_doc = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    sample = labels_by_doc.agg((F.max("toxic") > 0).alias("toxic")).orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    sample = broadcast_if_small(materialize(sample.limit(config.max_texts)))
    with materialized(
        docs.select("doc_id", sanitize_text()).join(sample, "doc_id")
    ) as texts:
        words = texts.select(
            "toxic", explode(_distinct_words(col("text"))).alias("word")
        )
        doc_freqs = words.groupBy("word").agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
        with materialized(
            doc_freqs.filter(length("word").between(1, MAX_WORD_LENGTH))
        ) as doc_freqs:
            is_candidate = col("in_toxic") > 2 * col("in_clean")
            clean_vocab = doc_freqs.filter(~is_candidate).select("word", "in_clean")
            clean_vocab = clean_vocab.orderBy(desc("in_clean"), xxhash64("word"))
            clean_vocab = materialize(
                clean_vocab.limit(config.max_clean_words)
            ).toArrow()
            candidates = _find_candidate_words(
                texts.filter("toxic"), doc_freqs.filter(is_candidate), config
            ).toArrow()

    candidates = candidates.sort_by([("doc_id", "ascending"), ("word", "ascending")])
    return _fit(
        _select_toxic_sentences(candidates), clean_vocab.sort_by("word"), config
    )


def score_toxicity(docs: DataFrame, machine: KernelMachine) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score`` >= 0.5).

    Scores every word of every document without a shuffle. Text that is null or has no letters
    scores 0. Duplicate rows and rows with a null ``doc_id`` are scored normally.

    Text length is unrestricted, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", _normalize_text(sanitize_text()).alias("text"))
    margins = map_batches(
        texts, partial(_make_scorer, machine), "doc_id BIGINT, margin DOUBLE"
    )
    score = 1 / (1 + exp(-_SCORE_SLOPE * col("margin")))
    predicted = (score >= 0.5).cast("int")
    return margins.select("doc_id", score.alias("score"), predicted.alias("predicted"))


def _normalize_text(text: Column) -> Column:
    """Lowercase, keep only letters and whitespace, and join runs of single letters into words."""
    letters = regexp_replace(lower(text), r"[^\p{L}\s]+", "")
    return regexp_replace(letters, r"(?<!\S)(\S) ++(?=\S(?!\S))", "$1")


def _distinct_words(text: Column) -> Column:
    return array_distinct(split(_normalize_text(text), r"\s+"))


def _find_candidate_words(
    toxic_texts: DataFrame, candidate_words: DataFrame, config: TrainingConfig
) -> DataFrame:
    sentences = posexplode(split("text", _SENTENCE_END_PATTERN)).alias(
        "sentence", "text"
    )
    rank_window = Window.partitionBy("doc_id").orderBy(
        col("in_clean") - col("in_toxic"), "word"
    )
    return (
        toxic_texts.select("doc_id", sentences)
        .select(
            "doc_id", "sentence", explode(_distinct_words(col("text"))).alias("word")
        )
        .groupBy("doc_id", "word")
        .agg(F.min("sentence").alias("sentence"))
        .join(candidate_words, "word")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= config.suspects_per_text)
    )


def _select_toxic_sentences(candidates: pa.Table) -> list[list[str]]:
    """Return the candidate words of each sentence with a likely toxic word, most probable first.

    Expectation maximization estimates each word's probability of making a document toxic (a
    noisy-OR model). A word is down-weighted when other words explain its documents, and gets no
    weight for explaining only one. It still counts as toxic if it rarely appears in clean documents
    and co-occurs with varying words. Rare words in near-duplicate documents fail this check because
    they always co-occur with the same words.
    """
    if not len(candidates):
        return []
    words = candidates["word"].combine_chunks().dictionary_encode()
    word_idx = words.indices.to_numpy().astype(np.int64)
    doc_idx = np.unique(candidates["doc_id"].to_numpy(), return_inverse=True)[1]
    in_toxic = candidates["in_toxic"].to_numpy()
    in_clean = candidates["in_clean"].to_numpy()
    probs = in_toxic / (in_toxic + in_clean + 10)
    for _ in range(200):
        doc_probs = 1 - 0.99 * np.exp(np.bincount(doc_idx, np.log1p(-probs)))
        expected_counts = np.bincount(word_idx, probs / doc_probs[doc_idx])[word_idx]
        probs = np.maximum(expected_counts - 1, 0) / (in_toxic + in_clean)

    doc_freqs = np.bincount(word_idx)
    independent_counts = doc_freqs.copy()
    for toxic_word_idx in np.unique(word_idx[probs >= _MIN_PROBABILITY]):
        cooccurrences = np.bincount(
            word_idx, np.isin(doc_idx, doc_idx[word_idx == toxic_word_idx])
        )
        independent_counts = np.minimum(independent_counts, doc_freqs - cooccurrences)
    is_predictive = (independent_counts >= doc_freqs / 4)[word_idx] & (
        in_toxic >= _MIN_SUPPORT_TEXTS + 50 * in_clean
    )
    probs = np.where(is_predictive, in_toxic / (in_toxic + 1), probs)

    sentences = defaultdict(list)
    sentence_keys = zip(doc_idx.tolist(), candidates["sentence"].to_pylist())
    for key, prob, word in zip(sentence_keys, probs.tolist(), words.to_pylist()):
        sentences[key].append((prob, word))
    ranked = (sorted(bag, reverse=True) for bag in sentences.values())
    return [
        [word for _, word in bag] for bag in ranked if bag[0][0] >= _MIN_PROBABILITY
    ]


def _fit(
    sentences: Sequence[list[str]], clean_vocab: pa.Table, config: TrainingConfig
) -> KernelMachine:
    """Alternate between fitting the model and selecting each class's highest-margin words.

    These are the witness (top-scoring word) of each toxic sentence and the hard negatives among
    the clean words. They are the support vectors, so they serve as the landmarks.
    """
    machine = KernelMachine(config.kernel)
    if not sentences:
        return machine
    clean_words = clean_vocab["word"].to_numpy()
    clean_costs = -config.cost * np.sqrt(clean_vocab["in_clean"].to_numpy())
    candidates = sorted({word for bag in sentences for word in bag})

    top_words = [bag[0] for bag in sentences]
    positives = _most_common_words(top_words, config.landmarks // 2)
    machine = KernelMachine(config.kernel, positives, [1.0] * len(positives))
    negative_idx = np.argsort(clean_costs, kind="stable")[: config.landmarks // 4]
    for _ in range(_PASSES):
        margins = machine.margins(clean_words, machine.weights())
        hard_negative_idx = np.argsort(-margins, kind="stable")[: config.landmarks]
        negative_idx = np.union1d(negative_idx, hard_negative_idx)
        misspellings = _augment_with_misspellings(top_words)
        costs = [config.cost] * len(positives) + [config.cost / 10] * len(misspellings)
        machine = fit_kernel_machine(
            config.kernel,
            [*positives, *clean_words[hard_negative_idx]][: config.landmarks],
            [*positives, *misspellings, *clean_words[negative_idx]],
            np.concatenate([costs, clean_costs[negative_idx]]),
        )
        margin_by_word = dict(
            zip(candidates, machine.margins(candidates, machine.weights()).tolist())
        )
        top_words = [max(bag, key=margin_by_word.get) for bag in sentences]
        positives = _most_common_words(top_words, config.landmarks // 2)
    return _calibrate_bias(machine, clean_vocab, config.false_alarms)


def _calibrate_bias(
    machine: KernelMachine, clean_vocab: pa.Table, max_fpr: float
) -> KernelMachine:
    """Lower the bias until false positive words occur in at most ``max_fpr`` of clean documents."""
    margins = machine.margins(clean_vocab["word"].to_numpy(), machine.weights())
    order = np.argsort(-margins)
    doc_freqs = clean_vocab["in_clean"].to_numpy()[order]
    cutoff = np.searchsorted(
        doc_freqs.cumsum(), max_fpr * doc_freqs.max(initial=0), "right"
    )
    excess_margin = margins[order[cutoff:]].max(initial=0)
    return replace(machine, bias=machine.bias - 1.01 * float(excess_margin))


def _most_common_words(words: list[str], limit: int) -> list[str]:
    distinct, counts = np.unique(words, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")[:limit]].tolist()


def _augment_with_misspellings(words: list[str]) -> list[str]:
    """Sample words and repeat or insert a letter so that the model tolerates such variants."""
    rng = random.Random(0)

    def misspell(word: str) -> str:
        pos = rng.randint(1, len(word))
        insertion = rng.choice(
            [*rng.choices(string.ascii_lowercase, k=2), word[pos - 1] * 2]
        )
        return word[:pos] + insertion + word[pos:]

    return sorted(
        {misspell(word) for word in rng.choices(words, k=_MAX_AUGMENTED_WORDS)}
    )


def _make_scorer(machine: KernelMachine) -> BatchTransform:
    weights = machine.weights()

    def score_segments(segments: list[str]) -> list[bytes]:
        words = [segment.strip() for segment in segments]
        margins = np.full(len(words), -np.inf, np.float32)
        word_idx = [
            i for i, word in enumerate(words) if 0 < len(word) <= MAX_WORD_LENGTH
        ]
        chunks = [words[i] for i in word_idx]
        # Score longer words with overlapping sliding windows.
        for i in [i for i, word in enumerate(words) if len(word) > MAX_WORD_LENGTH]:
            starts = range(
                0, len(words[i]) - MAX_WORD_LENGTH // 2, MAX_WORD_LENGTH // 2
            )
            word_idx += [i] * len(starts)
            chunks += [words[i][start : start + MAX_WORD_LENGTH] for start in starts]
        np.maximum.at(
            margins, np.array(word_idx, np.int64), machine.margins(chunks, weights)
        )
        return margins.view("V4").tolist()

    before_space = np.zeros((256, 256), bool)
    before_space[:, list(string.whitespace.encode())] = True
    margin_mapper = SegmentMapper(
        partial(byte_pairs, before_space), score_segments, np.float32
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        margins, offsets = margin_mapper(batch["text"])
        max_margins = np.maximum.reduceat(np.append(margins, -np.inf), offsets[:-1])
        return {
            "doc_id": batch["doc_id"],
            "margin": np.where(np.diff(offsets), max_margins, -np.inf),
        }

    return score_batch
