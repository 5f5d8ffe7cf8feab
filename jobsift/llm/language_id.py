"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of their vectors, each rotated by its place in the run.  A text is the
sum of its runs' vectors, a language the sum of its texts' directions, and a
text is in the language whose sum it has the largest cosine with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1024
CLASSES = 128
_AT_ONCE = 1 << 18  # letters of a long text that are handled together


def _letter_class(code: int) -> int:
    """0: no letter; a to z and the accented Latin letters each have a class, others share 69."""
    if not chr(code).isalpha():
        return 0
    if 97 <= code <= 122:
        return code - 96
    return 27 + code - 0xE0 if 0xE0 <= code <= 0xFF else 59 + code % (CLASSES - 59)


class LetterVectors:
    """Text vectors; the random letters follow from a fixed seed, so every worker has the same ones."""

    _shared: LetterVectors | None = None

    def __init__(self) -> None:
        letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))
        first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
        self._pairs = (first[:, None] * second[None]).reshape(-1, DIMENSIONS)
        self._third = letters
        self._classes = np.array([_letter_class(c) for c in range(0x30000)] + [0], np.uint8)

    @classmethod
    def shared(cls) -> LetterVectors:
        if cls._shared is None:
            cls._shared = cls()
        return cls._shared

    def _runs(self, text: str) -> Iterator[np.ndarray]:
        """The numbers of the three-letter runs; whatever stands between words counts as one blank."""
        before = np.zeros(1, np.int64)
        for start in range(0, len(text), _AT_ONCE):
            part = text[start:start + _AT_ONCE].lower()
            codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
            letters = np.concatenate([before, self._classes[np.minimum(codes, 0x30000)]])
            letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
            yield (letters[:-2] * CLASSES + letters[1:-1]) * CLASSES + letters[2:]
            before = letters[-2:]
        if before[-1]:
            yield np.array([(before[-2] * CLASSES + before[-1]) * CLASSES]) if len(before) > 1 else np.array([], np.int64)

    def text(self, text: str | None) -> np.ndarray | None:
        """The text's vector with length 1; None for a text without letters."""
        total = np.zeros(DIMENSIONS, np.float32)
        for runs in self._runs(text or ""):
            kinds, counts = np.unique(runs, return_counts=True)
            kinds, counts = kinds[kinds > 0], counts[kinds > 0]
            for i in range(0, len(kinds), 4096):
                pairs, third = np.divmod(kinds[i:i + 4096], CLASSES)
                total += counts[i:i + 4096].astype(np.float32) @ (self._pairs[pairs] * self._third[third]).astype(np.float32)
        length = float(np.linalg.norm(total))
        return total / length if length else None


@dataclass
class LanguageModel:
    languages: list[str]
    prototypes: np.ndarray  # one row of length 1 for each language

    def predict(self, text: str | None) -> tuple[str, float]:
        vector = LetterVectors.shared().text(text)
        if vector is None or not self.languages:
            return UNKNOWN, 0.0
        near = self.prototypes @ vector
        best = int(np.argmax(near))
        return self.languages[best], float(min(1.0, max(0.0, near[best])))

    def column(self, text: str | Column) -> Column:
        """A struct of ``lang_pred`` and ``score``, the cosine with that language, for a text column.

        A text that is null or has no letter is ``und`` with score 0.
        """
        @F.pandas_udf("lang_pred string, score double")
        def identify(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.predict(t) for t in texts], columns=["lang_pred", "score"])

        return identify(text)


def fit_languages(labelled: DataFrame, texts_per_language: int = 3000, max_languages: int = 500) -> LanguageModel:
    """Learn the languages of ``labelled`` (text, lang) from a sample of about ``texts_per_language`` texts each.

    The sample is chosen by a hash of the text, so repeated runs learn the
    same.  Rows with a null lang are left out.  More than ``max_languages``
    different values of ``lang`` are an error: a column like that holds
    something else.
    """
    labelled = labelled.filter(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().limit(max_languages + 1).collect()}
    if len(sizes) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def sums(batches):
        total: dict[str, np.ndarray] = {}
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"], strict=True):
                if (vector := LetterVectors.shared().text(text)) is not None:
                    total[lang] = total.get(lang, 0) + vector.astype(np.float64)
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "dimension": np.arange(DIMENSIONS), "value": vector})

    parts = sample.select("text", "lang").mapInPandas(sums, "lang string, dimension int, value double")
    rows = parts.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).toPandas()
    table = rows.pivot(index="lang", columns="dimension", values="value").sort_index()
    prototypes = table.to_numpy(np.float64).reshape(-1, DIMENSIONS)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    return LanguageModel([str(x) for x in table.index], prototypes.astype(np.float32))
