"""Removing passages that an earlier document already has.

A text is read as lines; a long line is broken at the ends of its sentences and at
commas that aren't close together, so that a passage inside one long line
counts as several lines too.  What is still long is broken after words or
characters of certain kinds, which are the same wherever the passage stands.
Every three consecutive lines are a window.  A window that occurs again in the
corpus is a repeat, and all lines that later occurrences cover are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.storage import store

WINDOW = 3


# A line of up to 120 characters, a sentence of a longer one, or a part of a sentence that ends in a mark.
_LINE = r"(?!\z)(?:(?<![^\n])[^\n]{1,120}+(?:\n++|\z)|[^\n.!?]{0,24}+[^\n.!?,;:|]*+(?:[.!?,;:|]++ *+\n*+|\n++|\z))"
# Marks, and about an eighth of the characters, of scripts without spaces: Thai to Burmese, Khmer, kana and Han.
_SPACELESS = "[。！？，、；：{}{}]".format(
    "".join(chr(c) for low, high in ((0xE00, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100)) for c in range(low + 2, high, 8)),
    "".join(f"{chr(c)}-{chr(c + 31)}" for c in range(0x4E00, 0xA000, 256)))


def _parts(line: Column, least: int, *ends: str) -> Column:
    """A line cut after each place that fits the first of ``ends``, or another where that is far; but not twice within ``least`` characters."""
    near = "|".join(f".{{0,100}}?{end}" for end in ends)
    return F.regexp_extract_all(line, F.lit(rf"(?s)(?!\z).{{0,{least}}}+(?:{near}|.*)"), F.lit(0))


def text_lines(text: Column, long: int = 80) -> Column:
    """The lines of a text, each with the white space that ends it; together they are the text.

    What is longer than ``long`` bytes is cut after words with certain last
    letters or lengths, and in scripts without spaces after certain characters.
    """
    def cut(line: Column) -> Column:
        size, bytes_ = F.length(line), F.octet_length(line)
        some_length = r"\s(?:\S{3}|\S{5})\s"  # words of these lengths occur in all scripts with spaces
        return (F.when(bytes_ <= long, F.array(line)).when(bytes_ == size, _parts(line, 20, "[nrs] ", some_length))
                .when(bytes_ > 2 * size, _parts(line, 5, _SPACELESS)).otherwise(_parts(line, 20, "[nrsνςотийםןنة] ", some_length)))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_LINE), F.lit(0)), cut))


def once(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` with a further column that Spark computes once a row, however often lambdas use it."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` and a hash for each window; white space at the ends of lines doesn't count.

    A text of fewer than three lines is one window.
    """
    hashes = F.transform(text_lines(F.col("text")), lambda x: F.xxhash64(F.trim(x, F.lit(" \r\n\t"))))
    places = F.sequence(F.lit(1), F.greatest(F.size("hashes") - WINDOW, F.lit(0)) + 1)
    return (once(docs.select("doc_id", "text"), hashes, "hashes")
            .select("doc_id", F.posexplode(F.transform(places, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))).alias("place", "window")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the passages that an earlier document or place has.

    The first occurrence, by ``doc_id`` and place, stays.  Adds ``removed_lines``, a
    count; a column of that name is replaced, all others stay.
    A text of fewer than three lines is a passage as a whole.  Null and blank
    texts stay as they are and have no lines.  Rows without a ``doc_id`` pass unchanged and are compared
    with nothing.  Rows that share a ``doc_id`` count as one document, so
    repeated rows all keep the same lines.
    """
    docs = docs.drop("removed_lines")
    windows = store(_windows(docs.filter(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\S"))), "windows")
    # One row for each window, however often it occurs: Spark combines occurrences before the shuffle.
    repeated = store(
        windows.groupBy("window").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1").select("window", "first"), "repeated_windows")
    later = windows.join(repeated, "window").filter(F.struct("doc_id", "place") > F.col("first"))
    covered = store(later.groupBy("doc_id").agg(F.collect_set("place").alias("_covered")), "covered_places")
    removed = F.flatten(F.transform("_covered", lambda at: F.sequence(at, at + WINDOW - 1)))
    places = F.sequence(F.lit(0), F.size("_parts") - 1)
    changed = F.col("_covered").isNotNull()
    marked = once(docs.join(covered, "doc_id", "left"), F.when(changed, text_lines(F.col("text"))), "_parts")
    marked = once(marked, F.when(changed & F.col("_parts").isNotNull(), F.array_except(places, removed)), "_kept")
    text = F.array_join(F.transform("_kept", lambda i: F.get("_parts", i)), "")
    return (marked.withColumn("text", F.coalesce(text, F.col("text")))
            .withColumn("removed_lines", F.when(F.col("_kept").isNotNull(), F.size("_parts") - F.size("_kept")).otherwise(0))
            .drop("_covered", "_parts", "_kept"))
