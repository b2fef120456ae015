"""Hash trees against plain Python, on rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tabprep.llm import manifest

SCHEMA = "doc_id long, source string, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level):
    """Root of the hashes, and for each what stands before and after it on its way up."""
    steps = [[] for _ in level]
    at = list(range(len(level)))
    while len(level) > 1:
        for leaf, i in enumerate(at):
            steps[leaf].append(("".join(level[i // 3 * 3:i]), "".join(level[i + 1:i // 3 * 3 + 3])))
        at = [i // 3 for i in at]
        level = [sha(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], steps


def expected(rows, changed):
    trees = {}
    for doc, source, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], row_hash(*r))):
        trees.setdefault(source, []).append((doc, row_hash(doc, source, text), row_hash(doc, source, changed(text))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    roots = {s: climb([leaf for _, leaf, _ in trees[s]]) for s in names}
    root, tops = climb([roots[s][0] for s in names])
    for source, top in zip(names, tops):
        for (doc, leaf, seen), steps in zip(trees[source], roots[source][1]):
            node = seen
            for before, after in steps + top:
                node = sha(before, node, after)
            yield doc, leaf, roots[source][0], root, sha(*(x for s in steps + top for x in s)), node, node == root


@pytest.mark.parametrize("levels", [7, 2])
def test_manifest_matches_plain_python(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", 3 ** levels)
    rows = [(i, "big", f"text {i}\n" * (i % 3)) for i in range(100)] + [(i, f"s{i % 13}", "é\n") for i in range(100, 140)]
    rows += [(None, None, None), (7, None, ""), (8, "", "a\nb"), (9, "ü", "x" * 100_000), (7, None, ""), (3, "big", "again\n")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], f"{SCHEMA}, place string").repartition(5)
    copy = F.replace("text", F.lit("\n"), F.lit(""))
    hashed = docs.select("*", manifest.row_hash("doc_id", "source", "text").alias("leaf"),
                         manifest.row_hash("doc_id", "source", copy).alias("seen"))
    got = manifest.write_manifest(hashed, str(tmp_path / "manifest"))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(
        expected(rows, lambda t: t and t.replace("\n", "")), key=key)


def test_single_row_and_no_rows(spark, tmp_path):
    one = spark.createDataFrame([(1, "a", "x", "x")], "doc_id long, source string, leaf string, seen string")
    one = one.withColumns({"leaf": F.sha2("leaf", 256), "seen": F.sha2("seen", 256)})
    row = manifest.write_manifest(one, str(tmp_path / "one")).first()
    assert row["root"] == row["subroot"] == row["leaf"] == sha("x") and row["proof_sha256"] == sha("") and row["verified"]
    assert manifest.write_manifest(one.where("false"), str(tmp_path / "none")).count() == 0


def test_places_fill_the_block_and_keep_subtrees_together():
    for levels in range(1, 9):
        found = manifest.places(levels)
        assert sorted(p for level in found for p in level) == list(range(sum(3 ** k for k in range(levels))))
    # Of four levels the upper two take the first places, then comes one subtree after another.
    upper, lower = manifest.places(4)[:2], manifest.places(4)[2:]
    assert max(map(max, upper)) == 3
    assert sorted([lower[0][0], *lower[1][:3]]) == [4, 5, 6, 7]
