"""Packing tokenized documents into training sequences by the sum-of-squares rule.

A sequence that is being filled has a gap.  The rule looks at how many open
sequences there are of each gap and puts the next piece where the sum of the
squares of these counts becomes smallest.  No gap size piles up, so nearly
every sequence finds pieces that fill it.  A new sequence is begun only when
no open one has room.
"""

from __future__ import annotations

import base64
import math
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Stands for the end of a text; its id follows those in the vocabulary's file.
END_MARK = "<|endoftext|>"

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
CACHED_WORDS = 400_000


class WordEncoder:
    """Encodes text with a byte-level vocabulary, remembering the ids of words.

    The split pattern never joins a word to the white space after it, so the
    ids of a text are those of its words one after the other.  An end mark inside
    a text is one id, and what stands before and after it is encoded apart.
    """

    # Like the vocabulary's own pattern, with all that stands between white space in one match.
    _words = re.compile(r" ?\S+|\s+(?!\S)|\s+")
    # White space other than spaces and line breaks, or several in a row.
    _uneven = re.compile(r"[^\S \n]|[ \n][ \n]")
    # White space to Python's expressions but not to the vocabulary's.
    _separators = re.compile("[\x1c-\x1f]")

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._end_mark = array("I", [len(ranks)]).tobytes()
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def _split(self, text: str) -> list[str]:
        """Words that together are the text after a space; each lacks its own first space, if it has one."""
        if self._uneven.search(text):
            return [w[1:] if w[0] == " " and w[1:2] not in ("", "\n") else "\0" + w for w in self._words.findall(text)]
        first, *others = text.replace("\n", " \n").split(" ")
        return ["\0" + first, *others] if first else others

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if END_MARK in text:
            return self._end_mark.join(map(self, text.split(END_MARK)))
        if "\0" in text or self._separators.search(text):
            return self._encode(text)
        words, known = self._split(text), self._known
        for word in words:
            if word not in known:
                # A zero marks words without a space in front; line breaks never have one.
                known[word] = self._encode(word[1:] if word[:1] == "\0" else word if word[:1] == "\n" else " " + word)
        ids = b"".join(map(known.__getitem__, words))
        if len(known) > CACHED_WORDS:
            known.clear()
        return ids


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document's token ids, ended by ``end_id`` and cut into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut; their first piece takes
    the odd length and the others are full.  ``ids`` holds little-endian
    unsigned 32-bit ids.  A null text counts as empty: one piece with the end
    id.  Repeated rows give repeated pieces.
    """
    ranks_path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = WordEncoder(ranks_path)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)] if n > capacity else [0]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                held += len(ids)
                if held > 16_000_000:
                    yield _piece_batch(rows)
                    rows, held = [], 0
            yield _piece_batch(rows)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece; pieces are placed from the longest to the shortest."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # counts[g]: open sequences with gap g.  Full ones don't count, so gap 0 stays at zero.
    counts = np.zeros(capacity + 1, np.int64)
    made, never = 0, np.iinfo(np.int64).max
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        after = counts[:capacity + 1 - size]
        # Change of the sum of squares when a gap g turns into g - size.
        change = 2 * (after - counts[size:]) + 2
        change[0] -= 1
        change[counts[size:] == 0] = never
        change[-1] = never - 1  # a new sequence, if no open one has room
        gap = int(np.argmin(change)) + size
        if gap == capacity:
            number, made = made, made + 1
        else:
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            counts[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, shard_rows: int = 16_384) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no holes.

    Pieces are dealt by hash into shards of about ``shard_rows``, each packed
    in a task of its own, so the work grows with the cluster and a shard ends
    with a few sequences that aren't full.  All other columns stay; columns
    named ``sequence_id`` or ``offset`` are replaced.  ``pieces`` is read
    twice: pass a stored table where it is costly to make.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shards = max(1, math.ceil(pieces.count() / shard_rows))

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), capacity)
        first = rows["_shard"][0].as_py() * 2**32
        return rows.drop_columns("_shard").append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))
    return (pieces.withColumn("_shard", shard).repartition(shards, "_shard").groupBy("_shard")
            .applyInArrow(pack_shard, f"{schema}, sequence_id bigint, offset bigint"))
