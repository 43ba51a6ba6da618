from __future__ import annotations

import itertools
import random

from hypothesis import given
from hypothesis import strategies as st

from queuemill.llm.alignment import longest_common_subsequence, patience_diff

lines = st.lists(st.integers(0, 9), max_size=30)


def check_alignment(pairs, a, b) -> None:
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in itertools.pairwise(pairs))


def lcs_length(a, b) -> int:
    row = [0] * (len(b) + 1)
    for line_a in a:
        prev_row, row = row, [0]
        for j, line_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if line_a == line_b else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


@given(lines, lines)
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    pairs = longest_common_subsequence(a, b)
    check_alignment(pairs, a, b)
    assert len(pairs) == lcs_length(a, b)


@given(lines, lines)
def test_patience_diff_leaves_no_common_lines_between_matches(a, b):
    pairs = patience_diff(a, b)
    check_alignment(pairs, a, b)
    for (i, j), (k, m) in itertools.pairwise([(-1, -1), *pairs, (len(a), len(b))]):
        assert set(a[i + 1 : k]).isdisjoint(b[j + 1 : m])


def test_patience_diff_prefers_unique_line_over_repeated_lines():
    a, b = [7, 0, 0, 0], [0, 0, 0, 7]
    assert patience_diff(a, b) == [(0, 3)]
    assert len(longest_common_subsequence(a, b)) == 3


def test_patience_diff_aligns_long_low_cardinality_inputs():
    rng = random.Random(0)
    a, b = (rng.choices(range(3), k=10_000) for _ in range(2))
    pairs = patience_diff(a, b)
    check_alignment(pairs, a, b)
    assert len(pairs) > 6000
