"""Looking words up in the stored index."""

from tabprep.plans import text


def test_look_up_reads_one_shelf(spark, data_dir, tmp_path):
    index = text.text_search_index(spark, data_dir, str(tmp_path / "index"))
    word = index.orderBy("occurrences", ascending=False).first()["word"]
    found = text.look_up(spark, str(tmp_path / "index"), word.upper())
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, index.where(index.word == word).collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shelf" in plan and "PushedFilters: [IsNotNull(word), EqualTo(word," in plan
    assert text.look_up(spark, str(tmp_path / "index"), "no such word").count() == 0


def test_words_follow_unicode(spark):
    # Made-up lines: an accent as a combining mark, digits, several scripts, repeats.
    lines = [("a", 1, "Cafe\u0301 CAF\u00c9 x2 x2, x2"), ("a", 2, "x2"), ("b", 1, "слово-Слово 漢字"), ("c", 1, "")]
    rows = text.word_index(spark.createDataFrame(lines, "file_name string, line_no int, line string")).collect()
    got = {(r["word"], r["file_name"]): (r["occurrences"], r["line_nos"]) for r in rows}
    assert got == {("cafe\u0301", "a"): (1, [1]), ("caf\u00e9", "a"): (1, [1]), ("x2", "a"): (4, [1, 2]), ("слово", "b"): (2, [1]),
                   ("漢字", "b"): (1, [1])}
    assert all(abs(r["weight"] - r["occurrences"] * 1.0986122886681098) < 1e-12 for r in rows)
