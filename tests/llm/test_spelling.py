"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from rostersync.llm.spelling import count_words, group_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:]


def brute_force(counts, ratio):
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= ratio * n else None
        out[w] = (form, n, len(near), counts[form] if form else None)
    def root(w):
        return root(out[w][0]) if out[w][0] else w
    return {w: (form, root(w), *rest) for w, (form, *rest) in out.items()}


@pytest.mark.parametrize("letters, longest", [("ab", 6), ("abcé", 9), ("a\U0001F600", 12)])
def test_variants_are_those_of_all_pairs(spark, letters, longest):
    rng = random.Random(longest)
    counts = {"".join(rng.choice(letters) for _ in range(rng.randint(1, longest))): 3 ** rng.randint(0, 9) for _ in range(700)}
    counts |= {"a" * 5000: 1, "a" * 4999 + "b": 30, "a" * 4999: 300}
    rows = spark.createDataFrame([*counts.items(), (None, 5), ("", 5)], "word string, n bigint")
    got = {r["word"]: tuple(r)[1:] for r in group_variants(rows, 3).collect()}
    assert got == brute_force(counts, 3)
    assert max(x[2] for x in got.values()) > 1 and any(x[0] and x[0] != x[1] for x in got.values())


def test_words_are_counted_over_whole_texts(documents):
    rows = [(1, "Garden garden_GARDENS gardens1gardens"), (2, None), (3, ""), (4, "ÉCOLIERS écoliers écoliers" + " x" * 50_000 + " gardens")]
    got = {r["word"]: r["n"] for r in count_words(documents(rows)).collect()}
    assert got == {"gardens": 4, "écoliers": 2}
    assert group_variants(count_words(documents([]))).count() == 0


def test_a_ratio_that_allows_circles_is_refused(spark):
    with pytest.raises(ValueError):
        group_variants(spark.createDataFrame([("a", 1)], "word string, n bigint"), 1)
