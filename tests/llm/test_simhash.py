"""Fingerprints and the search for near ones against plain Python, on made-up texts."""

import numpy as np
import pyarrow as pa
import pytest

from tabprep.llm import simhash


def differ(a, b):
    return sum(bin((x ^ y) & (1 << 64) - 1).count("1") for x, y in zip(a, b))


def test_likeness_follows_the_share_of_common_text(spark):
    base, other = [f"word{i}" for i in range(400)], [f"new{i}" for i in range(400)]
    shares = [0, 10, 25, 50, 75, 100]
    texts = [" ".join(base[:len(base) * s // 100] + other[len(base) * s // 100:]) for s in shares]
    rows = spark.createDataFrame([(s, " ".join(base), t) for s, t in zip(shares, texts)], "share long, base string, text string")
    found = simhash.with_fingerprints(rows, {"a": "base", "b": "text"})
    assert found.columns == ["share", "a", "b"]
    like = {r["share"]: r["likeness"] for r in found.withColumn("likeness", simhash.likeness("a", "b")).collect()}
    assert like[100] == 1 and all(abs(like[s] - s / 100) < 0.2 for s in shares)


def test_odd_texts_have_fingerprints_that_do_not_depend_on_their_neighbours():
    long = " ".join(f"w{i % 977}x{i % 31}" for i in range(80_000))
    texts = [None, "", " \n", "one", "ONE", long, "x" * 1_000_000, "é 漢字", "one", long]
    together = simhash.fingerprints(pa.array(texts, pa.string()))
    alone = [simhash.fingerprints(pa.array([t], pa.string()))[0] for t in texts]
    assert (together == np.array(alone)).all()
    assert not together[:3].any() and (together[3] == together[4]).all() and (together[5] == together[9]).all()
    assert len({tuple(f) for f in together.tolist()}) == 5 and simhash.fingerprints(pa.array([], pa.string())).shape == (0, 4)


@pytest.mark.parametrize("radius", [0, 7, 12])
def test_search_finds_all_within_the_radius(spark, radius):
    random = np.random.default_rng(radius)
    base = random.integers(-1 << 63, 1 << 63, (5, simhash.LONGS))
    prints = [base[0].tolist(), base[0].tolist()]
    for i in range(300):
        near = base[i % 5].copy()
        for bit in random.choice(simhash.BITS, i % 15, replace=False):
            near[bit // 64] ^= np.int64(np.uint64(1 << int(bit % 64)).view(np.int64))
        prints.append(near.tolist())
    docs = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint array<long>").repartition(4)
    got = simhash.near_fingerprints(docs.where("doc_id % 50 = 0"), docs, radius).collect()
    found = {(tuple(r["fingerprint"]), tuple(r["near"])): (r["distance"], r["n_docs"]) for r in got}
    assert len(found) == len(got)
    distinct = {tuple(p) for p in prints}
    assert found == {(tuple(q), p): (differ(q, p), prints.count(list(p))) for q in prints[::50] for p in distinct
                     if differ(q, p) <= radius}
    assert simhash.near_fingerprints(docs, docs.where("false"), radius).count() == 0
