"""SentencePiece ids of texts of any length, and back.

Byte-pair merging gives the only path through a text on which every two
neighbouring pieces are what the model makes of their joint text.  That makes
it a best-path search in which such steps weigh 0 and all others minus
infinity.  A very long text is cut into chunks.  For every piece that may
reach into a chunk, the chunk tells which pieces may then reach over its end.
These small transfer tables combine in any grouping.  Once each chunk's true
first and last piece are known, all chunks trace their ids independently.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.storage import store

SPACE = "▁"
CACHED_WORDS = 300_000
AT_ONCE = 200  # texts that are encoded and passed on together
Piece = tuple[int, int]  # where it begins and ends in the text


class Pieces:
    """A byte-pair SentencePiece model that leaves text as it is and has no piece with a line break."""

    _words = re.compile(r"\n[^ \n]*| +[^ \n]*")

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("the model has pieces that go on after a word's end")
        self.texts = {p.replace(SPACE, " ") for i, p in enumerate(pieces) if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))}
        self.longest = max(map(len, pieces))
        self._bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self._known: dict[str, bytes] = {}
        self.inner = lru_cache(1 << 16)(self._inner)
        self.follows = lru_cache(1 << 16)(lambda a, b: self.inner(a + b) == self.inner(a) + self.inner(b))

    def _inner(self, text: str) -> tuple[int, ...]:
        """Ids of text inside a document; the line break in front takes the space that the model adds."""
        return tuple(self.model.encode("\n" + text)[2:])

    def _split(self, text: str) -> list[str]:
        """Words that together are the text with a space in front; all but those after a line break lack their first space."""
        spaced = text.replace(SPACE, " ").replace("\n", " \n")
        if "  " not in spaced and spaced[:1] != " ":
            return spaced.split(" ") if text else []
        return [w.removeprefix(" ") for w in self._words.findall(" " + text.replace(SPACE, " "))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """All ids of each text, word by word, since no piece goes on after a word's end."""
        known = self._known
        split = [self._split(text) for text in texts]
        new = list({word for words in split for word in words if word not in known})
        coded = self.model.encode(["\n" + (w if w[:1] == "\n" else " " + w) for w in new], num_threads=1)
        known.update(zip(new, (array("i", ids[2:]).tobytes() for ids in coded), strict=True))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]
        if len(known) > CACHED_WORDS:
            known.clear()
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text, without the space that the model puts in front."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")

    def ending_at(self, text: str, end: int) -> list[Piece]:
        """The pieces that end at a place; a character that the model lacks is a piece of its own."""
        longest = min(self.longest, end)
        return [(end - n, end) for n in range(1, longest + 1)
                if n == 1 or text[end - n:end] in self.texts and len(self.inner(text[end - n:end])) == 1]


def reach(pieces: Pieces, text: str, entries: list[Piece | None], stop: int) -> dict[Piece, tuple[int, Piece | None]]:
    """The pieces that paths from ``entries`` come to, until all end at ``stop`` or after it.

    Each piece has a bit mask of the entries that lead to it, and the piece
    before it.  None stands for the beginning of the text.
    """
    reached: dict[Piece, tuple[int, Piece | None]] = {}
    at: dict[int, list[Piece]] = {}
    first = 0 if None in entries else min(e[1] for e in entries if e)
    begin = 1 << entries.index(None) if None in entries else 0
    for i, entry in enumerate(entries):
        if entry:
            reached[entry] = (1 << i, None)
            at.setdefault(entry[1], []).append(entry)
    for end in range(first + 1, min(len(text), stop + pieces.longest - 1) + 1):
        for piece in pieces.ending_at(text, end):
            start = piece[0]
            if start >= stop or piece in reached:
                continue
            mask, before = (begin, None) if start == 0 else (0, None)
            for other in at.get(start, ()):
                if pieces.follows(text[other[0]:start], text[start:end]):
                    mask, before = mask | reached[other][0], other
            if mask:
                reached[piece] = (mask, before)
                at.setdefault(end, []).append(piece)
    return reached


def transfer(pieces: Pieces, text: str, start: int, stop: int) -> list[tuple[Piece | None, Piece]]:
    """Which pieces over ``start`` can lead to which over ``stop``, for a chunk with some text on both sides."""
    entries: list[Piece | None] = [None] if start == 0 else [
        p for end in range(start, min(len(text), start + pieces.longest - 1) + 1) for p in pieces.ending_at(text, end) if p[0] < start]
    return [(entries[i], piece) for piece, (mask, _) in reach(pieces, text, entries, stop).items() if piece[0] < stop <= piece[1]
            for i in range(len(entries)) if mask >> i & 1]


Table = list[tuple[Piece | None, Piece]]


def combine(before: Table, after: Table) -> Table:
    """The transfer table of two neighbours, be they chunks or combined chunks."""
    onward: dict[Piece | None, list[Piece]] = {}
    for a, b in after:
        onward.setdefault(a, []).append(b)
    return list(dict.fromkeys((a, c) for a, b in before for c in onward.get(b, ())))


def true_path(tables: list[Table], length: int) -> Table:
    """The first and last piece of each chunk on the one path from the beginning to the end of the text.

    Neighbours are combined until one table spans the text.  Going back, each
    combined table tells which piece lies between its halves.
    """
    levels = [tables]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([combine(*below[i:i + 2]) if i + 1 < len(below) else below[i] for i in range(0, len(below), 2)])
    path = [next((a, b) for a, b in levels.pop()[0] if a is None and b[1] == length)]
    for level in reversed(levels):
        halves: Table = []
        for i, (first, last) in enumerate(path):
            if 2 * i + 1 == len(level):
                halves.append((first, last))
                continue
            onward = {a for a, b in level[2 * i + 1] if b == last}
            between = next(b for a, b in level[2 * i] if a == first and b in onward)
            halves += [(first, between), (between, last)]
        path = halves
    return path


def trace(pieces: Pieces, text: str, first: Piece | None, last: Piece) -> list[int]:
    """The ids after the piece ``first`` up to ``last``."""
    if first == last:
        return []
    reached, found = reach(pieces, text, [first], last[0] + 1), []
    while last is not None and last != first:
        found.append(pieces.inner(text[last[0]:last[1]]))
        last = reached[last][1]
    return [i for ids in reversed(found) for i in ids]


def _encode_long(docs: DataFrame, model_path: str, chunk_chars: int) -> DataFrame:
    """``doc_id``, ``sha`` and ``ids`` of long texts, with a task's work bounded by a chunk."""
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas makes floating point of integers beside a null
    margin = 64
    text = F.concat(F.lit(" "), F.translate("text", SPACE, " "))
    begin = F.greatest(F.col("start") - margin, F.lit(0))
    chunks = store(
        docs.select("doc_id", "sha", text.alias("text"), F.explode(F.sequence(F.lit(0), F.length("text"), F.lit(chunk_chars))).alias("start"))
        .select("doc_id", "sha", "start", F.length("text").alias("length"), begin.alias("begin"),
                F.substring("text", begin + 1, F.col("start") - begin + chunk_chars + margin).alias("part")).distinct(), "chunks")
    ends = "array<struct<a0:int,a1:int,b0:int,b1:int>>"

    def tables(batches):
        pieces = _pieces(model_path)
        for rows in batches:
            made = []
            for start, length, begin, part in zip(rows["start"], rows["length"], rows["begin"], rows["part"], strict=True):
                stop = min(start + chunk_chars, length) - begin
                found = transfer(pieces, part, start - begin, stop)
                made.append([(-1, -1, b[0] + begin, b[1] + begin) if a is None else (a[0] + begin, a[1] + begin, b[0] + begin, b[1] + begin) for a, b in found])
            yield rows[["doc_id", "sha", "start", "length"]].assign(ends=made)

    def paths(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("start")
        each = [[(None if x["a0"] < 0 else (x["a0"], x["a1"]), (x["b0"], x["b1"])) for x in table] for table in rows["ends"]]
        path = true_path(each, int(rows["length"].iloc[0]))
        return rows[["doc_id", "sha", "start"]].assign(**{k: v for k, v in zip(("a0", "a1", "b0", "b1"), zip(*[(*(a or (-1, -1)), *b) for a, b in path], strict=True), strict=True)})

    def traced(batches):
        pieces = _pieces(model_path)
        for rows in batches:
            made = [trace(pieces, r.part, None if r.a0 < 0 else (r.a0 - r.begin, r.a1 - r.begin), (r.b0 - r.begin, r.b1 - r.begin)) for r in rows.itertuples()]
            yield rows[["doc_id", "sha", "start"]].assign(ids=made)

    key = "doc_id string, sha string, start int"
    spans = (chunks.select("doc_id", "sha", "start", "length", "begin", "part").mapInPandas(tables, f"{key}, length int, ends {ends}")
             .groupBy("doc_id", "sha").applyInPandas(paths, f"{key}, a0 int, a1 int, b0 int, b1 int"))
    same = chunks["doc_id"].eqNullSafe(spans["doc_id"]) & (chunks["sha"] == spans["sha"]) & (chunks["start"] == spans["start"])
    parts = chunks.join(spans, same).select(chunks["doc_id"], chunks["sha"], chunks["start"], "begin", "part", "a0", "a1", "b0", "b1").mapInPandas(traced, f"{key}, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("start", "ids")))
    return parts.groupBy("doc_id", "sha").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))


def encode(docs: DataFrame, model_path: str, long_chars: int = 100_000, chunk_chars: int = 16_384, verify: bool = False) -> DataFrame:
    """``doc_id``, ``text``, ``ids`` and ``restored`` for each row of ``docs``.

    ``ids`` are the model's ids.  With ``verify``, ``restored`` tells whether
    they decode to the very same text; otherwise it is null.

    Texts of over ``long_chars`` characters are cut into chunks of
    ``chunk_chars`` that are spread over the cluster.  Null and empty texts
    have no ids.  Repeated rows stay.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    # Decoding where the ids are made needs no second Python worker beside this one.
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_path)
        for batch in batches:
            for rows in (batch.slice(i, AT_ONCE) for i in range(0, len(batch), AT_ONCE)):
                texts = [text or "" for text in rows.column("text").to_pylist()]
                made = pieces.encode(texts)
                ends = np.cumsum([0, *map(len, made)], dtype=np.int32)
                same = [pieces.decode(ids) == text if verify else None for ids, text in zip(made, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(ends, np.concatenate(made)), pa.array(same, pa.bool_())], ["doc_id", "text", "ids", "restored"])

    is_long = F.coalesce(F.length("text") > long_chars, F.lit(False))
    long = docs.filter(is_long).withColumn("sha", F.sha2("text", 256))
    coded = _encode_long(long, model_path, chunk_chars)
    whole = long.join(coded, long["doc_id"].cast("string").eqNullSafe(coded["doc_id"]) & (long["sha"] == coded["sha"])).select(long["doc_id"], "text", "ids")
    whole = whole.withColumn("restored", decode("ids", model_path) == F.col("text") if verify else F.lit(None).cast("boolean"))
    return docs.filter(~is_long).mapInArrow(code, "doc_id bigint, text string, ids array<int>, restored boolean").union(whole)


@lru_cache(1)
def _pieces(path: str) -> Pieces:
    """One model for all tasks of a Python worker; its caches would otherwise add up."""
    return Pieces(path)


def decode(ids: str | Column, model_path: str) -> Column:
    """The text of an array of ids.  Spaces come back as spaces, also where a text had the model's own space mark."""
    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else _pieces(model_path).decode(r) for r in rows], dtype="object")

    return text(ids)
