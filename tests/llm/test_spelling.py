"""Spelling variants against plain Python. All words are made up for the tests."""

import random
from collections import Counter

import pytest

from windcast.llm import spelling
from windcast.llm.spelling import count_words, group_spellings, near_words


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    draw = random.Random(8)
    found = {"aaaaa", "aaaaaa", "aaaaaaa", "aabaa", "ababab", "bababa", "straße", "strasse", "größe", "grösse"}
    stems = ["".join(draw.choice("abcdeñü") for _ in range(draw.randrange(5, 9))) for _ in range(60)]
    for stem in stems:
        for _ in range(8):
            at = draw.randrange(len(stem))
            found.add(draw.choice([stem, stem[:at] + stem[at + 1 :], stem[:at] + draw.choice("abcé") + stem[at:], stem[:at] + draw.choice("abcé") + stem[at + 1 :]]))
    return sorted(w for w in found if len(w) >= 5)


@pytest.mark.parametrize("size", [8, 400, 200_000])
def test_near_words_equal_brute_force(spark, words, size, monkeypatch):
    """With small and large gram dictionaries, so that short, grown and full-length grams occur."""
    monkeypatch.setattr(spelling.frequent_grams, "__defaults__", (size,))
    df = near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark, words):
    draw = random.Random(9)
    n = {w: draw.choice([3, 4, 9, 20, 21, 50, 300]) for w in words}
    rows = {r["word"]: tuple(r) for r in group_spellings(spark.createDataFrame(list(n.items()), "word string, n long")).collect()}
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda b: (-n[b], b), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert rows == {w: (w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in words}
    assert any(form[w] and form[form[w]] for w in words)


def test_count_words(spark):
    texts = [None, "", "Hello hello, HELLO-World", "Äpfel äpfel ÄPFEL Äpfel", "hello9world x×yzab " * 3, "中文 " + "word " * 50_000]
    rows = [(t, i) for i, t in enumerate([*texts, "hello"])]
    counts = Counter({"hello": 3 + 3 + 1, "world": 1 + 3, "x×yzab": 3, "Äpfel": 3})
    found = {r["word"]: r["n"] for r in count_words(spark.createDataFrame(rows, "text string, n int")).collect()}
    assert found == counts
    assert count_words(spark.createDataFrame([], "text string")).count() == 0
    assert group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
