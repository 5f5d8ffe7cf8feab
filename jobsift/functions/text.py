"""Column expressions over card text: lines, badges, filters and flags."""

from __future__ import annotations

import functools
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift import rules

# All characters that Unicode calls white space; ``trim`` alone keeps tabs and no-break spaces.
_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
          "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.btrim(col, F.lit(_SPACE))


def _literal_alternation(values) -> str:
    return "|".join(re.escape(v) for v in values)


_BADGE_RE = _literal_alternation(rules.BADGE_MARKERS)


def clean_lines(text: Column) -> Column:
    """Card text to its trimmed, non-blank, non-badge lines, order kept.

    Null text gives an empty list.
    """
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), strip_ws)
    return F.filter(lines, lambda ln: (ln != F.lit("")) & ~ln.rlike(_BADGE_RE))


def is_easy_apply(text: Column) -> Column:
    """True when the text shows the Easy Apply badge (case-sensitive)."""
    return F.coalesce(text.contains(rules.EASY_APPLY), F.lit(False))


def _quote_regex(col: Column) -> Column:
    # \Q...\E quoting; a literal \E inside the phrase is split out of the quote.
    return F.concat(F.lit(r"\Q"), F.replace(col, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def whole_word_pattern(phrases: Column) -> Column:
    """One case-insensitive, Unicode-aware regex matching any phrase as a whole word.

    ``\\b`` boundaries on both sides, like a word-boundary search per phrase;
    so ``C++`` needs a word character after it.  Null for a null or empty list.
    """
    body = F.array_join(F.transform(phrases, _quote_regex), "|")
    return F.when(F.size(phrases) > 0,
                  F.concat(F.lit(r"(?iU)\b(?:"), body, F.lit(r")\b")))


def matches_title_filters(text: Column, pattern: Column) -> Column:
    """Keep-flag of the title filter: no pattern keeps; null text never matches.

    Unlike ``regexp_like``, ``regexp_instr`` compiles a pattern again only when it changes from row to row.
    """
    flat = F.replace(text, F.lit("\n"), F.lit(" "))
    return F.when(pattern.isNull(), F.lit(True)).otherwise(
        F.coalesce(F.regexp_instr(flat, pattern) > 0, F.lit(False)))


def hits_blocklist(text: Column, words) -> Column:
    """True when the lower-cased text contains a lower-cased blocklist word."""
    words = [w for w in (words or []) if w]
    if not words:
        return F.lit(False)
    low = F.lower(text)
    hit = functools.reduce(lambda a, b: a | b, [low.contains(w.lower()) for w in words])
    return F.coalesce(hit, F.lit(False))


def already_applied_or_listed(text: Column, words) -> Column:
    """True for text containing 'Applied' or equal to a blocklist entry."""
    cond = text.contains(rules.APPLIED_MARKER)
    if words:
        cond = cond | text.isin(list(words))
    return F.coalesce(cond, F.lit(False))
