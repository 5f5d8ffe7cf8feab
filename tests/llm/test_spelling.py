"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

import pytest

from jobsift.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    rng, made = random.Random(6), Counter()
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(6, 9)))
        for _ in range(8):
            made[word] += rng.choice([1, 5, 30, 200])
            at, kind = rng.randrange(len(word)), rng.choice("idr")
            changed = word[:at] + rng.choice("abéz") * (kind != "d") + word[at + (kind != "i"):]
            word = changed if len(changed) >= 6 else word
    return {w: n for w, n in made.items() if n >= 5}


def test_an_acceptor_finds_every_near_pair_once(words):
    acceptor = spelling.Acceptor(sorted(words))
    found = [tuple(sorted(p)) for p in acceptor.near_pairs()]
    assert len(found) == len(set(found)) and set(found) == {(a, b) for a in words for b in words if a < b and near(a, b)}
    assert len(acceptor.edges) < sum(map(len, words)) / 3  # endings are shared


@pytest.mark.parametrize("largest", [20_000, 3])
def test_near_words_equal_all_pairs(corpus_spark, words, largest):
    table = corpus_spark.createDataFrame(list(words.items()), "word string, n bigint")
    found = {r.word: (r.n_near, r.near, r.near_n) for r in spelling.near_words(table, 6, largest).collect()}
    want = {}
    for a in words:
        others = [b for b in words if near(a, b)]
        if others:
            best = min(others, key=lambda b: (-words[b], b))
            want[a] = (len(others), best, words[best])
    assert found == want


def test_variants_lead_to_their_root(corpus_spark):
    counts = {"kitchen": 800, "kitchan": 100, "kitchxan": 10, "Letters": 30, "lettérs": 5, "single": 9, "rarely": 4, "short": 90}
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "123 !", "x" * 70_000 + " " + "x" * 70_000]
    docs = corpus_spark.createDataFrame([(t, 1, "f") for t in texts], "text string, n int, form string").repartition(3)
    found = {r.word: tuple(r)[1:] for r in spelling.variants(docs).collect()}
    assert found == {"kitchen": (None, "kitchen", 800, 1, None), "kitchan": ("kitchen", "kitchen", 100, 2, 800), "kitchxan": ("kitchan", "kitchen", 10, 1, 100),
                     "letters": (None, "letters", 30, 1, None), "lettérs": ("letters", "letters", 5, 1, 30), "single": (None, "single", 9, 0, None)}
    assert spelling.variants(docs.limit(0)).count() == 0


def test_very_long_words(corpus_spark):
    long = "ab" * 10_000
    table = corpus_spark.createDataFrame([(long + "ccc", 9), (long + "cdc", 8), ("c" + long + "ccc", 7)], "word string, n bigint")
    assert {r.word[-3:]: r.n_near for r in spelling.near_words(table).filter("near_n = 9").collect()} == {"cdc": 1, "ccc": 1}
