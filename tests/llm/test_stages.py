"""Each stage of the corpus pipeline takes out what it should and leaves the rest alone."""

import pytest

import corpus_pipeline
from tests.llm.test_corpus import prose

SHARED, ITEM = prose(900, 40), prose(901, 25)
SCHEMA = "doc_id long, text string, toxicity string, component_id int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with planted cases, and columns that have the names of results."""
    texts = {k: prose(k, 80) for k in range(40)}
    # Made-up insults, to give the grammar something to find.
    texts |= {k: prose(k, 40) + ". You are an idiot and you are a worthless moron. " + prose(k + 500, 40) for k in range(100, 130)}
    texts |= {200: texts[3], 201: texts[4] + " end", 202: texts[5]}
    texts |= {300: prose(300, 60) + " " + SHARED + " " + prose(301, 60), 301: prose(302, 60) + " " + SHARED + " " + prose(303, 60)}
    texts |= {400: prose(400, 90) + " " + ITEM + " " + prose(401, 70), 500: None, 501: "", 502: " \n", 503: None}
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, t, "mine", 7) for k, t in texts.items()], SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(100 <= k < 130)) for k in texts if k % 4], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, prose(902, 30)), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_stages_take_out_what_was_planted(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"toxicity": set(range(100, 130)), "near duplicates": {200, 201, 202}, "repeated passages": set(), "benchmark leaks": {400}}
    left = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        rows = {r.doc_id: r for r in docs.collect()}
        left -= gone[name]
        assert (set(rows), docs.count(), docs.columns) == (left, len(left), ["doc_id", "text", "toxicity", "component_id"]), name
        assert {(r.toxicity, r.component_id) for r in rows.values()} == {("mine", 7)}
    assert SHARED in rows[300].text and SHARED not in rows[301].text
    assert all(rows[k].text == texts[k] for k in left - {301})
    name, encode = corpus_pipeline.STAGES[-1]
    pieces = {r.doc_id: r for r in encode(spark, docs, folder).collect()}
    assert set(pieces) == left and all(r.exact for r in pieces.values())
    assert {r.doc_id: r.piece_ids for r in corpus_pipeline.run(spark, folder).collect()} == {k: r.piece_ids for k, r in pieces.items()}


def test_stages_take_empty_tables(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
