"""The corpus pipeline and its stages on small made-up documents: null, empty and repeated rows included."""

import random

import pytest

import corpus_pipeline as pipeline
from jobsift.llm.jobs import held_out
from tests.llm.conftest import DOCUMENTS

WORDS = "the old house stands near a quiet river and its garden is full of light from early spring until late autumn".split()


def prose(rng, sentences):
    return " ".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def documents(corpus_spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 12)) for i in range(60)]
    rows += [(100 + i, " ".join("BUY!!" for _ in range(60))) for i in range(20)]  # of low quality
    rows += [(200, None), (201, ""), (202, "12 !? 34"), (203, rows[5][1]), (None, prose(rng, 12)), (204, "".join(rng.choices("бгджзклмнпрст", k=300)))]
    return corpus_spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows * 2], DOCUMENTS)


@pytest.fixture(scope="module")
def tables(corpus_spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = documents.filter("doc_id < 200").distinct().selectExpr("doc_id", "int(doc_id < 100) AS quality", "0 AS toxic")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(rows):
    return sorted((r.doc_id for r in rows.collect()), key=str)


def test_texts_in_no_known_language_go(corpus_spark, documents, tables):
    kept = pipeline.keep_known_languages(corpus_spark, documents, tables)
    assert set(ids(kept)) == {*range(60), *range(100, 120), 203, None} and kept.columns == documents.columns


def test_poor_texts_go(corpus_spark, documents, tables):
    kept = set(ids(pipeline.keep_good_texts(corpus_spark, documents.filter("length(text) > 100"), tables)))
    assert {*range(60), 203, None} <= kept and not kept & set(range(100, 120))


def test_emptied_texts_go(corpus_spark, documents, tables):
    kept = pipeline.remove_passages(corpus_spark, documents, tables)
    found = ids(kept)
    assert 203 not in found and found.count(5) == 2 and found.count(200) == found.count(201) == 2
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in kept.collect())


def test_one_row_of_each_group_stays(corpus_spark, documents, tables):
    found = ids(pipeline.keep_one_of_each(corpus_spark, documents, tables))
    assert found.count(5) == 1 and 203 not in found and found.count(100) == 1 and 101 not in found and found.count(None) == 2


def test_every_document_is_packed_once(corpus_spark, documents, tables):
    packed = pipeline.run(corpus_spark, tables).filter("doc_id IS NOT NULL").collect()
    assert sorted(r.doc_id for r in packed) == list(range(60)) and all(r.length > 100 for r in packed)
    assert documents.filter(held_out()).count() > 0
    assert all(stage(corpus_spark, documents.limit(0), tables).count() == 0 for _, stage in pipeline.STAGES)
