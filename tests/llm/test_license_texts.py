"""License notices against a plain scan of every block, on made-up texts."""

import random
import re

from jobsift.llm.license_texts import NOTICES, PHRASES, Template, find_notices, scan_licenses


def plainly(text, templates, share):
    words, found = re.findall("[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), set()
    for t in templates:
        size, kinds = len(t.words), set(t.words)
        if t.exact:
            found |= {(t.label, True, i, 1.0) for i in range(len(words)) if words[i:i + size] == t.words}
        else:
            for start in range(0, len(words), size):
                shared = len(kinds & set(words[start:start + 2 * size]))
                if shared >= t.needed(share):
                    found.add((t.label, False, start, shared / len(kinds)))
    return len(words), found


def test_notices_equal_a_plain_scan(corpus_spark, odd_documents):
    rng = random.Random(9)
    templates = [Template.of("x", "a b", True), Template.of("y", "b a b", True), Template.of("one", "e", True), Template.of("long", "a b c d e f g h a b"), Template.of("short", "c d e")]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices("aBcdefghijklmnopqé", k=rng.randint(0, 60))) for _ in range(300)] + [None, "", " ", "a b", "K b a b"]
    docs = corpus_spark.createDataFrame([(t, i, "kept") for i, t in enumerate(texts)], "text string, n_words int, label string").repartition(3)
    for share in (1.0, 0.7):
        for r in find_notices(docs, templates, share).collect():
            n_words, want = plainly(r.text, templates, share)
            assert r.n_words == n_words and r.label == "kept" and len(r.notices) == len(want) and {tuple(x) for x in r.notices} == want, r.text
    assert find_notices(odd_documents, templates).count() == odd_documents.count()


def test_licenses_of_documents(corpus_spark):
    filler = "some other words of a text " * 20
    texts = {"Released under the\nMIT License.": ("mit", "mit", 1), f"{filler}GNU General Public License, mit-license, MIT LICENSE": ("gpl,mit", "gpl,mit", 3),
             f"{filler}{dict(NOTICES)['mit']} {filler}": ("", "mit", 0), "Licensed under CC BY-NC 4.0.": ("cc-by", "cc-by,cc-by-nc", 1), filler: ("", "", 0), "mit Lizenz": ("", "", 0)}
    docs = corpus_spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string")
    found = {r.text: r for r in scan_licenses(docs).collect()}
    assert all((found[t].base_labels, found[t].labels, found[t].n_base) == want for t, want in texts.items())
    assert found[None].n_words == found[""].score == 0 and found[None].first_word is None and len(PHRASES) == 4
    assert scan_licenses(docs.limit(0)).count() == 0
