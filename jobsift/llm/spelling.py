"""Spelling variants: words of a corpus that differ by one letter.

All words that begin alike are a minimised acceptor: an automaton in which equal
endings share their states.  Composed with a transducer that makes one edit and
with itself, it accepts just the pairs of words that are one edit apart.  An edit
leaves either the beginning or the end of a word whole, so each word goes to two
acceptors, one for its first letters and one, reading backwards, for its last.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.storage import store

LETTERS = "A-Za-zÀ-ÿ"
_WORD = re.compile(f"[{LETTERS}]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
LARGEST = 20_000  # words in one acceptor


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in the whole column ``text``.

    Words are runs of Latin letters, A to Z in lower case.  Null texts have none.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw: Counter[str] = Counter()
            for text in batch.column("text"):
                raw.update(_WORD.findall(text.as_py() or ""))
            words: Counter[str] = Counter()
            for word, n in raw.items():
                if len(word) >= min_length:
                    words[word.translate(_LOWER)] += n
            yield pa.RecordBatch.from_pydict({"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

    return docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class Acceptor:
    """The smallest automaton that accepts the given words, which come sorted and only once."""

    def __init__(self, words: Iterable[str]):
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.accepted: list[int] = []  # words from each state on
        self._known: dict[tuple, int] = {}
        self._found: dict[int, list[tuple[str, str]]] = {}
        path: list[tuple[dict[str, int], list[bool]]] = [({}, [False])]
        before = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                edges, final = path.pop()
                path[-1][0][before[len(path) - 1]] = self._state(edges, final[0])

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            close(shared)
            path += [({}, [False]) for _ in range(len(word) - shared)]
            path[-1][1][0] = True
            before = word
        close(0)
        self.start = self._state(path[0][0], path[0][1][0])

    def _state(self, edges: dict[str, int], final: bool) -> int:
        key = (final, *edges.items())
        if key not in self._known:
            self._known[key] = len(self.edges)
            self.edges.append(edges)
            self.final.append(final)
            self.accepted.append(final + sum(self.accepted[s] for s in edges.values()))
        return self._known[key]

    def _common(self, a: int, b: int, a_first: str | None = None) -> Iterator[str]:
        """The endings accepted from both states; with ``a_first`` only those that don't begin with it."""
        todo = [(a, b, "")]
        while todo:
            a, b, ending = todo.pop()
            if self.final[a] and self.final[b]:
                yield ending
            other = self.edges[b]
            todo += [(state, other[letter], ending + letter) for letter, state in self.edges[a].items() if letter in other and (ending or letter != a_first)]

    def _edits(self, state: int) -> list[tuple[str, str]]:
        """The pairs of endings from a state that differ by one edit of their first letter."""
        if state not in self._found:
            out = list(self.edges[state].items())
            pairs = [(a + end, b + end) for i, (a, x) in enumerate(out) for b, y in out[i + 1:] for end in self._common(x, y)]
            # Of equal letters in a row the last is the one inserted, so that each pair is found once.
            pairs += [(end, a + end) for a, x in out for end in self._common(state, x, a)]
            self._found[state] = pairs
        return self._found[state]

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words that are one inserted, deleted or replaced letter apart, once."""
        todo = [(self.start, "")]
        while todo:
            state, beginning = todo.pop()
            for a, b in self._edits(state):
                yield beginning + a, beginning + b
            todo += [(next_state, beginning + letter) for letter, next_state in self.edges[state].items() if self.accepted[next_state] > 1]


def _near_in(words: dict[str, int], backwards: bool, whole: int) -> dict[str, list]:
    """For each word its number of near words, and the commonest as (-n, word).

    Pairs that differ in their first ``whole`` letters belong to the acceptors that read backwards.
    """
    turned = sorted(w[::-1] for w in words) if backwards else sorted(words)
    near: dict[str, list] = {}
    for a, b in Acceptor(turned).near_pairs() if len(turned) > 1 else ():
        if backwards:
            a, b = a[::-1], b[::-1]
        if (a[:whole] != b[:whole]) == backwards:
            for word, other in ((a, b), (b, a)):
                best = (-words[other], other)
                if word in near:
                    near[word][0] += 1
                    near[word][1] = min(near[word][1], best)
                else:
                    near[word] = [1, best]
    return near


def _without_one(word: Column, first: Column, last: Column) -> Column:
    """Hashes of ``word`` without each of the letters from ``first`` to ``last``, and of ``word`` itself."""
    shorter = F.transform(F.sequence(first, last), lambda i: F.xxhash64(F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.length(word)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), shorter))


def near_words(words: DataFrame, min_length: int = 6, largest: int = LARGEST) -> DataFrame:
    """``word``, ``n_near`` and its commonest near word (``near``, ``near_n``), for words that have one.

    ``words`` has distinct ``word`` of at least ``min_length`` letters, and ``n``.
    An acceptor holds the words with the same first, or last, half of
    ``min_length`` letters.  Where those are more than ``largest``, it is
    split by what remains of a word without one letter, which two near words
    have in common.
    """
    whole = min_length // 2
    sides = F.explode(F.array(F.struct(F.lit(False).alias("backwards"), F.substring("word", 1, whole).alias("part")),
                              F.struct(F.lit(True).alias("backwards"), F.expr(f"right(word, {whole})").alias("part")))).alias("start")
    dealt = words.select("word", "n", sides)
    full = store(dealt.groupBy("start").count().filter(F.col("count") > largest).select("start", F.lit(True).alias("full")), "full_acceptors")
    word, size = F.col("word"), F.length("word")
    split = F.when(F.col("start.backwards"), _without_one(word, F.lit(1), F.lit(whole))).otherwise(_without_one(word, F.lit(whole + 1), size)) if whole else _without_one(word, F.lit(1), size)
    keyed = (dealt.join(full, "start", "left")
             .select("word", "n", "start.backwards", F.explode(F.when(F.col("full"), split).otherwise(F.array(F.xxhash64("start.part")))).alias("key")))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("backwards", "key", "word", "n")), strict=True))
        found: list[tuple] = []
        for (backwards, _), group in groupby(rows, itemgetter(0, 1)):
            found += [(word, n, best[1], -best[0]) for word, (n, best) in _near_in({r[2]: r[3] for r in group}, backwards, whole).items()]
            if len(found) >= 10_000:
                yield made(found)
                found = []
        yield made(found)

    def made(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else ((),) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)], ["word", "n_near", "near", "near_n"])

    found = keyed.repartition("backwards", "key").sortWithinPartitions("backwards", "key").mapInArrow(compose, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at each word of ``forms`` (word, form)."""
    state = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = store(state.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        state = ahead.select("word", "root")
        if not ahead.filter("moved").limit(1).count():
            return state


def variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The words of ``docs`` (text, ...) grouped with the spelling that they are variants of.

    A word's ``form`` is the commonest word that is one letter apart (of equals
    the first in code-point order), if it occurs at least ``times`` as often.
    ``root`` is where the forms lead in the end.  Also returns ``n``, the
    number of near words ``n_near``, and ``form_n``.  Rarer and shorter words
    are left out; null and empty texts have none; repeated rows count each.
    """
    words = store(count_words(docs, min_length, min_count), "words")
    near = near_words(words, min_length)
    known = F.col("near_n") >= times * F.col("n")
    formed = store(words.join(near, "word", "left").select("word", F.when(known, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("near_n")).alias("form_n")), "forms")
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
