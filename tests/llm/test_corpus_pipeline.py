"""The stages of the corpus pipeline on odd rows made up for the tests."""

import pytest

import corpus_pipeline as pipeline

# Extra columns that have the names of columns the stages make themselves.
SCHEMA = ("doc_id long, text string, source string, n_chars long, rule string, n_words string, n_lines string, _words string, "
          "_group string, hash string, node string, document string")
PLAIN = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(60))
LINE = "This line is found in many documents, word for word."


def rows(*docs):
    return [(i, text, "web", len(text or ""), *["kept as it is"] * 8) for i, text in docs]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", OTHER)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(rows((1, PLAIN), (1, PLAIN), (2, None), (3, ""), (None, OTHER), (4, f"{LINE}\n{PLAIN} end")),
                          SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def apply(spark, stage, docs, folder):
    frame = spark.createDataFrame(rows(*docs), SCHEMA)
    kept = stage(spark, frame, folder)
    assert kept.columns == frame.columns
    found = kept.collect()
    assert all(r["source"] == "web" and set(r[4:]) == {"kept as it is"} and r["n_chars"] == len(r["text"] or "") for r in found)
    return sorted(((r["doc_id"], r["text"]) for r in found), key=str)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_empty_tables_stay_empty(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_quality_keeps_plain_texts(spark, folder):
    docs = [(1, PLAIN), (1, PLAIN), (2, None), (3, ""), (4, "same words " * 40), (None, OTHER)]
    assert apply(spark, pipeline.keep_quality, docs, folder) == sorted([(1, PLAIN), (1, PLAIN), (None, OTHER)], key=str)


def test_shared_lines_leave_all_but_the_last_document(spark, folder):
    docs = [(1, LINE), (2, f"{LINE}\n{PLAIN}"), (3, LINE), (4, None), (5, "")]
    assert apply(spark, pipeline.drop_shared_lines, docs, folder) == [(2, PLAIN), (3, LINE), (4, ""), (5, "")]


def test_one_near_copy_of_each_group_stays(spark, folder):
    docs = [(5, PLAIN), (5, PLAIN), (7, PLAIN + " end"), (None, PLAIN), (None, OTHER), (None, OTHER), (8, "two words"), (9, None), (10, "")]
    assert apply(spark, pipeline.drop_near_copies, docs, folder) == sorted(
        [(5, PLAIN), (None, OTHER), (8, "two words"), (9, None), (10, "")], key=str)


def test_benchmark_passages_go(spark, folder):
    docs = [(1, PLAIN), (2, f"{PLAIN} {OTHER}"), (None, OTHER.upper()), (3, None), (3, None)]
    assert apply(spark, pipeline.drop_contaminated, docs, folder) == [(1, PLAIN), (3, None), (3, None)]


def test_run_packs_what_is_left(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    # The null and empty texts, a copy, a near copy and the benchmark item have gone.
    assert {r["doc_id"] for r in pieces} == {1} and sum(r["length"] for r in pieces) == pieces[0]["doc_tokens"]
