"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule is a host and the beginning of a path.  Rules are kept as 64-bit
digests in a sorted file that every worker maps into memory; all rules that
could fit a URL are looked up by binary search, and a digest that is found is
confirmed against the rule's stored text.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
VERDICTS = "host string, path string, rule string, verdict string"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A to Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = rest[:end].encode("utf-8", "replace").lower().decode("utf-8")
    path = rest[end:]
    return host, path[:min((i for i in map(path.find, "?#") if i >= 0), default=len(path))]


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))



class RuleFile:
    """The rules in one file: how many, digests in order, verdicts, where texts begin, and the texts."""

    @staticmethod
    def write(rules: Iterable[tuple[str, str]], path: str) -> None:
        """``rules`` are pairs of a verdict and a rule such as ``example.com/en/``; of equal rules the last holds."""
        latest = {rule: verdict for verdict, rule in rules}
        order = sorted(latest, key=lambda rule: (_digest(rule), rule))
        texts = [rule.encode() for rule in order]
        with open(path, "wb") as out:
            for values, kind in (([len(order)], "<u8"), ([_digest(r) for r in order], "<u8"), (np.cumsum([0, *map(len, texts)]), "<u8"),
                                 ([latest[r] == BLOCK for r in order], "u1")):
                out.write(np.asarray(values, kind).tobytes())
            out.write(b"".join(texts))

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view("<u8")[0])
        self.digests = data[8:8 + 8 * n].view("<u8")
        self.starts = data[8 + 8 * n:16 + 16 * n].view("<u8")
        self.blocks = data[16 + 16 * n:16 + 17 * n]
        self.texts = data[16 + 17 * n:]
        paths = {bytes(self.texts[int(a):int(b)]).partition(b"/")[2].decode() for a, b in zip(self.starts[:-1], self.starts[1:], strict=True)}
        self.path_lengths = sorted({len(p) + 1 for p in paths})

    def find(self, wanted: list[str]) -> np.ndarray:
        """The place of each text among the rules, or -1."""
        keys = np.fromiter(map(_digest, wanted), np.uint64, len(wanted))
        at = np.searchsorted(self.digests, keys)
        found = np.full(len(wanted), -1)
        for i in np.flatnonzero(self.digests.take(at, mode="clip") == keys if len(self.digests) else np.zeros(len(wanted), bool)):
            text, place = wanted[i].encode("utf-8", "replace"), int(at[i])
            while place < len(self.digests) and self.digests[place] == keys[i]:
                if bytes(self.texts[int(self.starts[place]):int(self.starts[place + 1])]) == text:
                    found[i] = place
                    break
                place += 1
        return found

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule that would fit: the host and each domain above it, with each beginning of the path that rules use."""
        names = host.split(".")
        return [f"{'.'.join(names[i:])}{path[:n]}" for i in range(len(names)) for n in self.path_lengths if n <= len(path)] if host and path else []


def judge(spark: SparkSession, rules: list[tuple[str, str]], url: str | Column, otherwise: str = ALLOW) -> Column:
    """A struct of ``host``, ``path``, the longest ``rule`` that fits a URL, and its ``verdict``.

    A rule fits its host and all hosts below it if the path starts with the
    rule's.  Without a rule, ``rule`` is null and the verdict ``otherwise``;
    that includes null URLs and those without a host.  ``rules`` is a list
    held by the caller; its file is sent to every executor once.
    """
    name = f"url_rules_{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
    RuleFile.write(rules, path)
    spark.sparkContext.addFile(path)

    @F.pandas_udf(VERDICTS)
    def verdicts(urls: pd.Series) -> pd.DataFrame:
        file = RuleFile(SparkFiles.get(name))
        parts = [split_url(u) for u in urls]
        options = [file.candidates(*p) for p in parts]
        found = file.find([rule for each in options for rule in each])
        rows, at = [], 0
        for (host, path), each in zip(parts, options, strict=True):
            fits = [(len(rule), rule, place) for rule, place in zip(each, found[at:at + len(each)], strict=True) if place >= 0]
            at += len(each)
            _, rule, place = max(fits, default=(0, None, -1))
            rows.append((host, path, rule, otherwise if rule is None else BLOCK if file.blocks[place] else ALLOW))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return verdicts(url)
