"""The corpus pipeline's stages on rows built for the test."""

import random

import pytest

import corpus_pipeline as pipeline
from cometlens.llm.neighbours import nearest_neighbours
from cometlens.llm.repeats import remove_repeats
from cometlens.llm.simhash import near_duplicates
from cometlens.llm.token_matrix import token_windows


def prose(seed):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(300)], k=80))


@pytest.fixture
def rows(documents, spark):
    """Copies, a near copy, a repeated id, rows without id, text or source."""
    first = documents([prose(0), prose(0) + " ", prose(0) + " end", prose(1), None, "", "..."], sources={0: "a", 3: "b"})
    again = documents([prose(2), prose(3)], first=3)
    nameless = documents([prose(0), prose(5)]).selectExpr("CAST(NULL AS LONG) AS doc_id", *first.columns[1:])
    return first.union(again).union(nameless)


def test_stages_keep_clean_documents(spark, rows):
    docs = pipeline.known_language(spark, rows, "")
    assert docs.columns == rows.columns and docs.count() == 8
    docs = pipeline.without_copies(spark, docs, "")
    texts = sorted(r.text for r in docs.where("text NOT LIKE '% end'").collect())
    assert len(set(texts)) >= 5 and {prose(1), prose(2), prose(3), prose(5)} < set(texts)
    docs = pipeline.without_near_copies(spark, docs, "")
    assert docs.columns == rows.columns
    assert {prose(1), prose(2), prose(3), prose(5)} <= {r.text for r in docs.collect()}
    mixed = pipeline.mixed(spark, docs, "")
    assert mixed.columns == rows.columns and mixed.groupBy("text").count().where("count > 3").isEmpty()
    assert pipeline.packed(spark, mixed, "").count() >= mixed.count()
    for _, stage in pipeline.STAGES:
        assert stage(spark, rows.limit(0), "").count() == 0


def test_copies_go_and_clean_texts_stay_when_ids_repeat(spark):
    a, other = prose(0), prose(1)
    near = a + " end"
    docs = spark.createDataFrame([(1, a), (2, near), (2, other), (3, "x"), (3, a + " ")], "doc_id long, text string")
    docs = pipeline.without_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted([(2, near), (2, other), (3, "x"), (3, a + " ")])
    docs = pipeline.without_near_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted([(2, near), (2, other), (3, "x")])


def test_rows_without_an_id(spark, rows, vocabulary):
    groups = {r.fingerprint: r.component_id for r in near_duplicates(rows).where("doc_id IS NULL").collect()}
    assert len(groups) == 2 and None in groups.values() and 0 in groups.values()
    assert remove_repeats(rows).where("doc_id IS NULL").count() == 2
    assert sum(d is None for w in token_windows(rows, vocabulary).collect() for d in w.doc_ids) == 2
    vectors = spark.createDataFrame([(None, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in nearest_neighbours(vectors, vectors.where("vec_id = 1")).collect()] == [2]
