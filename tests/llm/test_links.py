"""Fingerprints, groups, vectors, archives, rules and piece ids against brute force, on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
import xxhash

from jobsift.llm import minhash, sentencepiece_scan, simhash, url_rules, vector_search, warc
from jobsift.llm.components import components
from jobsift.session import work_path


def group(nodes, links):
    """Each node's smallest reachable node."""
    least = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
        if not changed:
            return least


def test_components(corpus_spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 130)] + [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(500, -i) for i in range(1, 40)]
    found = {r.node: r.component for r in components(corpus_spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = group({n for link in links for n in link}, links)
    assert all(found.get(n, n) == least for n, least in want.items())
    assert components(corpus_spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("rows", [10, 10**6, 10**10])
@pytest.mark.parametrize("distance", [0, 3, 4])
def test_segments_find_every_pair(rows, distance):
    cut, rng = simhash.segments(rows, distance), random.Random(rows)
    assert sum(width for _, width, _ in cut) == 64
    for _ in range(300):
        flipped = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any((flipped >> start & ((1 << width) - 1)).bit_count() <= radius for start, width, radius in cut)


def test_fingerprints_group_like_brute_force(corpus_spark):
    rng, prints = random.Random(4), set()
    for _ in range(12):
        fp = rng.getrandbits(64)
        for _ in range(12):
            prints.add(fp - (1 << 64) if fp >> 63 else fp)
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
                fp ^= 1 << bit
    prints = sorted(prints)
    links = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    found = {r.fp: r.class_fp for r in simhash.group_fingerprints(corpus_spark.createDataFrame([(p,) for p in prints], "fp bigint")).collect()}
    want = group(prints, links)
    assert len(found) == len(prints)
    assert all((found[a] == found[b]) == (want[a] == want[b]) for a in prints for b in prints)


def test_simhash_of_a_text():
    def plainly(text):
        words = text.lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", " ", "One", "one two three four", "A b c d e f g h A b c d e f"):
        assert simhash.simhash(text) & (1 << 64) - 1 == plainly(text)


def test_odd_documents_are_grouped(odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    of = {r.doc_id: r.component_id for r in rows}
    assert of[2] == of[3] == of[4] == 2 and of[6] == 6 and of[None] is None
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_minhash_estimates_and_edits(odd_documents):
    rows = minhash.edit_likeness(odd_documents).collect()
    order = sorted(((r.doc_id if r.doc_id is not None else -2**63, r.text or "") for r in odd_documents.collect()), key=lambda x: (-x[0], x[1]))
    want = []
    for i, (_, text) in enumerate(order):
        cut, after = len(text) // 3, order[(i + 1) % len(order)][1]
        want.append(hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest())
    assert sorted(r.edited_sha256 for r in rows) == sorted(want)
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_documents.collect())
    words = [str(i) for i in range(1000)]
    a, b = minhash.signature(" ".join(words)), minhash.signature(" ".join(words[:600] + [f"x{i}" for i in range(400)]))
    assert abs(minhash.likeness(a, b) - 596 / 1396) < 0.15
    assert minhash.edit_likeness(odd_documents.limit(0)).count() == 0


def test_minhash_pairs(corpus_spark, odd_documents):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join([*words[:-5], "a", "b"]), " ".join(words), " ".join(words[100:]), "other text of a few words only"]
    docs = corpus_spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted((r.left, r.right) for r in minhash.near_duplicates(docs).collect()) == [(0, 1), (0, 2)]
    assert {(2, 3), (2, 4)} <= {(r.left, r.right) for r in minhash.near_duplicates(odd_documents).collect()}


def test_pairs_just_above_the_limit_are_found(corpus_spark):
    """Made-up texts; each pair shares 86 of 106 shingles."""
    rows = []
    for i in range(0, 800, 2):
        words = [f"w{i}x{k}" for k in range(110)]
        rows += [(i, " ".join(words[:100])), (i + 1, " ".join(words[:90] + words[100:]))]
    found = minhash.near_duplicates(corpus_spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == 400 and all(r.right == r.left + 1 and r.jaccard == 86 / 106 for r in found)


def test_archive_round_trip(corpus_spark):
    pages = [(1, "http://a.example/", "<p>é</p>" * 9000), (2, None, "<p>é</p>" * 9000), (3, "http://b.example/\r\nX: y", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
             (7, "u", "WARC/1.1\r\n\r\n0\r\n\r\n" * 20)]
    table = corpus_spark.createDataFrame(pages, "page_id bigint, url string, html string")
    path = work_path(corpus_spark, "llm", "test_archive")
    warc.write_archive(table, warc.plan_revisits(table), path, segment_bytes=1000, chunk_bytes=333)
    read = {r.page_id: r for r in warc.read_archive(corpus_spark, path).collect()}
    assert read.keys() == {p[0] for p in pages} and read[2].record_type == "revisit" and read[2].refers_to == read[1].record_id
    assert all(bytes(read[i].payload) == (html or "").encode() for i, _, html in pages if i != 2)
    rows = {r.page_id: r for r in warc.archive_pages(table.withColumn("digest", table.url)).collect()}
    assert all(rows[i].payload_digest == hashlib.sha256((html or "").encode()).hexdigest() and rows[i].payload_bytes == len((html or "").encode()) for i, _, html in pages)
    assert [(i, r.refers_to) for i, r in rows.items() if r.record_type == "revisit"] == [(2, 1)]
    assert warc.archive_pages(table.limit(0)).count() == 0


def test_archived_ids_and_copies_come_back(corpus_spark):
    """Made-up pages: repeated rows, long and short, an id twice with other content, a null id and one beyond 2**53."""
    long = "<p>some words</p>" * 3000
    pages = [(2**53 + 1, "u", long), (2**53 + 1, "u", long), (3, "u", "short"), (3, "u", "short"), (None, "u", "no id"), (5, "u", long), (5, "u", "other content " * 20)]
    rows = warc.archive_pages(corpus_spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)).collect()
    want = sorted((str(i), hashlib.sha256(html.encode()).hexdigest()) for i, _, html in pages)
    assert sorted((str(r.page_id), r.payload_digest) for r in rows) == want
    assert {(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {(2**53 + 1, 5)}


def test_url_rules(corpus_spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    want = {"http://Example.COM/en/x": ("example.com", "/en/x", "example.com/en/", "block"), "https://www.example.com/en/?q": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://a.net/es/#f": ("a.net", "/es/", "net/es/", "block"), "http://a.net/es": ("a.net", "/es", None, "allow"), "http://a.com": ("a.com", "", None, "allow"),
            "http://a.com?x=/en/": ("a.com", "", None, "allow"), "no host": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://xcom/": ("xcom", "/", None, "allow")}
    urls = corpus_spark.createDataFrame([(u,) for u in want], "url string")
    assert {r.url: tuple(r.x) for r in urls.select("url", url_rules.judge(corpus_spark, rules, "url").alias("x")).collect()} == want


def test_url_digests_are_confirmed(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules, "_digest", lambda text: len(text))
    url_rules.RuleFile.write([("block", "a.com/"), ("allow", "b.com/"), ("block", "long.com/")], str(tmp_path / "rules"))
    file = url_rules.RuleFile(str(tmp_path / "rules"))
    assert [i >= 0 for i in file.find(["a.com/", "b.com/", "c.com/", "long.com/"])] == [True, True, False, True]


def test_nearest_vectors(corpus_spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 16))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [float("inf")] * 16), rows[3]]
    table = corpus_spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in vector_search.nearest(table, table.filter("vec_id % 20 = 0"), 10, 600).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.keys() == set(range(0, 1500, 20))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        assert len(near) == 10 and all(abs(scores[i] - s) < 1e-9 for i, s in near) and [s for _, s in near] == sorted((s for _, s in near), reverse=True)
        hits += len({i for i, _ in near} & set(best))
    assert hits >= 0.9 * 10 * len(found)
    assert vector_search.nearest(table.limit(0), table).count() == 0


def test_piece_ids_are_the_library_s(corpus_spark, odd_documents, tokenizers_dir):
    path = f"{tokenizers_dir}/piece_bpe_32k.model"
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(1)
    texts = ["".join(rng.choice(["a", "b", "th", "e", " ", "  ", "\n", "日", "é", "in", "g", "1", "\x00", "🙂", "▁", "s"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = corpus_spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, None), (2**53 + 1, "the thing " * 40), (None, "a text without an id " * 9)], "doc_id bigint, text string")
    for long_chars in (10**6, 10):
        coded = sentencepiece_scan.encode(docs, path, long_chars, 16)
        assert coded.filter(f"doc_id = {2**53 + 1}").count() == 1
        rows = coded.select("text", "ids", sentencepiece_scan.decode("ids", path).alias("back")).collect()
        assert len(rows) == len(texts) + 4
        for r in rows:
            assert r.ids == library.encode(r.text or "") and r.back == (r.text or "").replace("▁", " ")
    assert sentencepiece_scan.encode(odd_documents.filter("doc_id < 9"), path).count() == 8
