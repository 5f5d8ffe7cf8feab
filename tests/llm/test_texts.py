"""Packing, language, quality and passages, on small made-up texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobsift.llm import packing
from jobsift.llm.language_id import UNKNOWN, fit_languages
from jobsift.llm.packing import WordEncoder, pack, sum_of_squares, token_pieces
from jobsift.llm.passage_dedup import remove_repeated_passages
from jobsift.llm.text_quality import fit_quality, train

PARTS = ["a", "b", "'s", "the", " ", "  ", "\n", "\n\n", "日", "é", "1", "\x00", "🙂", "\t", "\r\n", "\xa0", "\x1d", ".", "A", "!!", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer(tokenizers_dir):
    return Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")


def test_word_ids_are_the_tokenizers_ids(tokenizers_dir, tokenizer):
    encode, rng = WordEncoder(f"{tokenizers_dir}/byte_bpe_50k.tiktoken"), random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_sequences_have_no_holes_and_hardly_waste_room():
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    sequence, offset = sum_of_squares(lengths, 100)
    for number in range(sequence.max() + 1):
        inside = np.flatnonzero(sequence == number)
        inside = inside[np.argsort(offset[inside])]
        assert offset[inside].tolist() == [0, *np.cumsum(lengths[inside])[:-1]] and lengths[inside].sum() <= 100
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 100 + 1


def test_pieces_join_to_the_document(odd_documents, tokenizers_dir, tokenizer):
    rows = pack(token_pieces(odd_documents, tokenizers_dir, 64), 64).collect()
    texts = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    for doc_id, text in texts:
        copies = texts.count((doc_id, text))
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)[::copies]
        ids = [i for r in mine for i in np.frombuffer(r.ids, "<u4")]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert [r.start for r in mine] == [0, *np.cumsum([r.length for r in mine])[:-1]]
        assert all(r.length == 64 for r in mine[1:])


def test_languages_are_told_apart(corpus_spark, odd_documents):
    texts = {"en": "the house and the garden with them", "fr": "les maisons et les jardins avec eux", "ru": "это наши дома и сады"}
    model = fit_languages(corpus_spark.createDataFrame([(t, k) for k, t in texts.items()] + [("nothing", None), (None, "en")], "text string, lang string"))
    assert model.languages == ["en", "fr", "ru"]
    assert [model.predict(t[3:])[0] for t in texts.values()] == list(texts)
    found = {r.doc_id: r.x for r in odd_documents.select("doc_id", model.column("text").alias("x")).collect()}
    assert all(found[i].lang_pred == UNKNOWN and found[i].score == 0 for i in (2, 3, 4, 8))
    assert found[5].lang_pred in texts and 0 <= found[5].score <= 1
    empty = fit_languages(corpus_spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("some text") == (UNKNOWN, 0.0)


def test_a_long_text_has_the_vector_of_its_runs(monkeypatch):
    from jobsift.llm import language_id

    text, vectors = "Über den Dächern, là-bas: the end " * 20, language_id.LetterVectors.shared()
    whole = vectors.text(text)
    monkeypatch.setattr(language_id, "_AT_ONCE", 7)
    assert np.allclose(whole, vectors.text(text), atol=1e-5)


def test_quality_is_learned(corpus_spark, odd_documents):
    rng = random.Random(5)
    words = "the old house stands near a quiet river and its garden is full of light".split()
    good = [" ".join(rng.choices(words, k=40)) + "." for _ in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(words, k=40)) for _ in range(100)]
    model = train(good[:240] + bad[:80], np.array([1] * 240 + [0] * 80, np.float32))
    assert np.mean([model.score(t) > 0.5 for t in good[240:]]) > 0.95 and np.mean([model.score(t) < 0.5 for t in bad[80:]]) > 0.95
    assert all(0 <= r[0] <= 1 for r in odd_documents.select(model.column("text")).collect())
    empty = fit_quality(odd_documents, corpus_spark.createDataFrame([], "doc_id bigint, quality int"))
    assert empty.score("some text") == 0.5


def test_later_occurrences_of_a_passage_go(corpus_spark):
    passage = "A first sentence that is shared.\nA second one follows it here.\nThe third one ends the passage.\n"
    long_line = " ".join(f"Sentence number {w} has a few words of its own." for w in ("one", "two", "three", "four", "five"))
    docs = corpus_spark.createDataFrame([
        (1, f"Opening of one.\n{passage}Close of one."), (2, f"Opening of two.\n{passage}Close of two."), (3, f"Own words. {long_line} More words."),
        (4, f"Other words. {long_line} The end."), (5, "The third one ends the passage.\nNothing else here is shared.")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert all(found[i].text == before[i] and found[i].removed_lines == 0 for i in (1, 3, 5))
    assert found[2].text == "Opening of two.\nClose of two." and found[2].removed_lines == 3
    assert found[4].text == "Other words. The end."


@pytest.mark.parametrize(("letters", "longest", "space", "length"), [
    ("abcdefghilmnoprstu", 9, " ", 55), ("абвгдежзиклмнопрсту", 9, " ", 55), ([chr(c) for c in range(0x4E00, 0x9000, 7)], 2, "", 90)])
def test_passages_without_marks_are_found(corpus_spark, letters, longest, space, length):
    """The texts are made up of random words."""
    rng = random.Random(11)

    def words(n: int) -> str:
        return "".join("".join(rng.choices(letters, k=rng.randint(1, longest))) + space for _ in range(n))

    rows = []
    for i in range(0, 200, 2):
        passage = words(length)
        rows += [(i, words(40) + passage + words(40)), (i + 1, words(30) + passage + words(30))]
    found = {r.doc_id: r for r in remove_repeated_passages(corpus_spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(found[i].text == t for i, t in rows[::2])
    assert sum(found[i].removed_lines > 0 for i, _ in rows[1::2]) >= 97


def test_odd_documents_keep_their_passages(corpus_spark, odd_documents):
    found = remove_repeated_passages(odd_documents.filter("doc_id <> 5 OR doc_id IS NULL"))
    assert found.columns == [*odd_documents.columns, "removed_lines"]
    assert sorted(map(str, found.select("doc_id", "text", "covered").collect())) == sorted(map(str, odd_documents.filter("doc_id <> 5 OR doc_id IS NULL").select("doc_id", "text", "covered").collect()))
    assert remove_repeated_passages(odd_documents.limit(0)).count() == 0
    assert packing.pack(corpus_spark.createDataFrame([], packing.PIECES)).count() == 0
