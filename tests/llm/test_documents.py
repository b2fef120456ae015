"""Training-data operators against plain Python on small rows made up for the tests."""

import collections
import hashlib
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabprep.llm import (decontaminate, language, line_dedup, packing, quality, shingle_join, token_files,
                         token_lengths, toxicity)
from tabprep.llm.tokens import TokenEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, source string, n_words string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
LINE = "This line is found in many documents."
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
# Made-up documents: nulls, empty and very long texts, repeated rows and ids,
# odd white space, shared lines and passages, copies and near copies.
ROWS = [
    (1, None, "a", "x"), (2, "", "a", "x"), (3, "  \n \t ", None, None), (None, LINE + "\nno id here", "b", None),
    (4, f"{LINE}\nfour", "a", None), (5, f" {LINE.upper()} \nfive", "a", None), (6, f"{LINE}\r\nsix\n{LINE}", "b", None),
    (7, LONG, "a", None), (8, LONG + " end", "c", None), (9, LONG, "a", None), (9, LONG, "a", None),
    (10, f"Start {PASSAGE} stop a  b   c \n d  ", "b", None), (11, PASSAGE.upper().replace(" ", ", "), "b", None),
    (12, "two words", "b", None), (13, "Two  words", "b", None), (14, "é 漢字 😀 <|endoftext|> it's", "b", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def ids_of(tokenizer, text, end):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, np.uint32).tobytes())


def test_token_files_round_trip(spark, docs, nothing, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path)
    got = sorted(token_files.token_digests(spark, path).collect(), key=lambda r: r["start"])
    start = 0
    for row, (doc, text, *_) in zip(got, sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))):
        ids = ids_of(tokenizer, text, 2)
        assert tuple(row) == (doc, start, len(ids), crc(ids))
        start += len(ids)
    some = {r["doc_id"]: r["ids"] for r in token_files.read_documents(spark, path, [2, 8, 12]).collect()}
    assert some == {i: ids_of(tokenizer, t, 2) for i, t, *_ in ROWS if i in (2, 8, 12)}
    token_files.write_token_files(nothing, str(tmp_path / "none"))
    assert token_files.token_digests(spark, str(tmp_path / "none")).count() == 0


def test_compression_replaces_repeated_pairs():
    ids = np.tile(np.arange(20, dtype=np.uint32), 500)
    symbols, rules, lengths = token_files.compress(ids, 20)
    grammar = token_files.Grammar(20, rules, lengths)
    assert len(symbols) < len(ids) / 4
    assert (grammar.expand(symbols) == ids).all()
    assert (grammar.expand_range(symbols, 777, 1234) == ids[777:1234]).all()
    same, rules, lengths = token_files.compress(np.zeros(1001, np.uint32), 1)
    assert (token_files.Grammar(1, rules, lengths).expand(same) == 0).all()


def test_length_histogram(docs, nothing, tokenizer):
    sizes = [len(ids_of(tokenizer, r[1], 2)) - 1 for r in ROWS]
    histogram = token_lengths.length_histogram(token_lengths.token_counts(docs)).cache()
    for r in histogram.collect():
        n = r["n_tokens"]
        assert (r["n_docs"], r["docs_cut"]) == (sizes.count(n), sum(s > n for s in sizes))
        assert r["kept_tokens"] == sum(min(s, n) for s in sizes)
        assert r["cut_tokens"] == sum(max(0, s - n) for s in sizes)
    assert token_lengths.truncated_total(histogram, 100).first()[0] == sum(min(s, 100) for s in sizes)
    assert token_lengths.length_quantile(histogram, 0.5).first()[0] == sorted(sizes)[(len(sizes) + 1) // 2 - 1]
    assert token_lengths.length_histogram(token_lengths.token_counts(nothing)).count() == 0


def test_packing_places_every_token_once(docs, nothing, tokenizer):
    rows = packing.pack(docs, mixture={"a": 3, "b": 1}).collect()
    by_place = sorted(rows, key=lambda r: (r["sequence_id"], r["offset"]))
    place = 0
    for r in by_place:
        assert r["sequence_id"] * 1024 + r["offset"] == place
        place += r["length"]
    assert place == sum(len(ids_of(tokenizer, r[1], 0)) for r in ROWS)
    pieces = collections.defaultdict(list)
    for r in rows:
        assert crc(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
    for doc, text, *_ in ROWS:
        if doc != 9:  # two rows have this id
            assert [i for _, ids in sorted(pieces[doc]) for i in ids] == ids_of(tokenizer, text, 0)
    assert packing.pack(nothing).count() == 0


def test_small_sources_keep_their_weight_and_are_mixed(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "OWN_QUEUES", 1)
    text = " ".join(f"w{i}" for i in range(700))
    sources = ["big"] * 40 + ["named"] * 4 + ["x"] * 12 + ["y"] * 12
    rows = [(i, f"{source} {i} {text}", source) for i, source in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = sorted(packing.pack(docs, mixture={"big": 1, "named": 1}).collect(),
                 key=lambda r: (r["sequence_id"], r["offset"]))
    place, held, pieces = 0, collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        assert r["sequence_id"] * 1024 + r["offset"] == place
        place += r["length"]
        held[sources[r["doc_id"]]] += [place] * r["length"]
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
    for doc, text, _ in rows:
        assert [i for _, ids in sorted(pieces[doc]) for i in ids] == ids_of(tokenizer, text, 0)
    # While it lasts, the named source fills as much as the big one.
    last = held["named"][-300]
    assert abs(sum(p <= last for p in held["big"]) - len(held["named"])) <= 1024
    # Sources without a weight advance together.
    middle = held["x"][len(held["x"]) // 2]
    assert abs(sum(p <= middle for p in held["y"]) - len(held["y"]) / 2) <= 1024


def test_special_tokens_in_texts_are_a_choice(spark):
    # A made-up text that spells out the end of a document.
    docs = spark.createDataFrame([(1, "one <|endoftext|>two <|endoftext|> x<|endoftext|>")], "doc_id long, text string")
    plain = Tokenizer.from_file(tokenizer_file())
    plain.encode_special_tokens = True
    for special, tokenizer in ((True, Tokenizer.from_file(tokenizer_file())), (False, plain)):
        ids = ids_of(tokenizer, docs.first()["text"], 0)
        assert packing.pack(docs, special=special).first()["ids"] == ids and (ids.count(50256) == 3) == special


def test_mixture_holds_while_sources_last():
    schedule = packing.Schedule(np.array([300_000, 100_000]), np.array([3, 1]))
    doc, _, length, place = schedule.pieces(np.array([0, 1]), np.array([0, 0]), np.array([300_000, 100_000]))
    second = np.zeros(391)
    np.add.at(second, place[doc == 1] // 1024, length[doc == 1])
    # What a source is owed never exceeds one quantum.
    assert (abs(np.cumsum(second) - 256 * np.arange(1, 392))[:380] <= 256).all()


def test_quality_measures_match_plain_python(docs, nothing):
    for r in quality.measure(docs.select("doc_id", "text")).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = collections.Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"], r["word_chars"], r["n_symbols"]) == (
            len(words), len(inside), len(lines) - len(set(lines)), sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)))
    assert quality.judge(nothing, []).count() == 0


def test_quality_rules_learn_a_threshold(spark):
    clean = [(i, " ".join(f"word{(i * j) % 101}" for j in range(1, 40)), 1) for i in range(200)]
    junk = [(1000 + i, " ".join(f"word{(i * j) % 101}##$" for j in range(1, 40)), 0) for i in range(100)]
    rows = spark.createDataFrame(clean + junk, "doc_id long, text string, quality int")
    rules = quality.learn_from_labels(rows.drop("quality"), rows.select("doc_id", "quality"))
    judged = quality.judge(rows, rules).where("not base_failed")
    assert rules and judged.where("kept <> (quality = 1)").count() == 0
    assert quality.learn_from_labels(rows.drop("quality"), rows.where("false").select("doc_id", "quality")) == []


def test_shared_lines_stay_in_the_last_document(docs, nothing):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = collections.defaultdict(list)
    for doc, text, *_ in ROWS:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(-1 if doc is None else doc)
    expected = collections.Counter()
    for doc, text, *_ in ROWS:
        lines = (text or "").split("\n")
        own = -1 if doc is None else doc
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == own]
        expected[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.drop_shared_lines(docs)
    assert got.columns == ["doc_id", "text", "source", "n_words", "n_lines", "n_dropped"]
    assert collections.Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()) == expected
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_line_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(1, 1 << 63, 5000).astype(np.uint64)
    index = line_dedup.LineIndex.build(keys, np.arange(5000) + 1, np.arange(5000))
    index = line_dedup.LineIndex.from_row(index.row())
    assert sorted(index.places(keys)) == list(range(5000))
    assert (index.probe(keys)[0] == np.arange(5000) + 1).all()
    assert (index.probe(keys + np.uint64(1 << 40))[0] == 0).all()


def test_benchmark_passages(spark, docs, nothing):
    items = spark.createDataFrame([(7, PASSAGE), (70, "two words"), (8, None), (9, "...")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.search_documents(docs, items).collect()}
    assert (got[10]["n_hit"], got[10]["items"]) == (12, ["7"])
    assert (got[11]["n_hit"], got[11]["n_words"]) == (12, 12)
    assert (got[12]["items"], got[13]["n_hit"]) == (["70"], 2)
    assert all(got[i]["n_hit"] == 0 for i in (None, 1, 2, 3, 7, 14))
    shuffled = spark.createDataFrame([(1, " ".join(PASSAGE.split()[9::-1]))], "doc_id long, text string")
    near = decontaminate.search_documents(shuffled, items).first()
    assert (near["n_hit"], near["near_items"]) == (0, ["7"])
    assert decontaminate.search_documents(nothing, items).count() == 0
    assert decontaminate.search_documents(docs, items.where("false")).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("block_chars, positions", [(1 << 20, 1 << 20), (60, 5)])
def test_benchmark_hits_match_a_plain_search(spark, monkeypatch, block_chars, positions):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(decontaminate, "POSITIONS", positions)
    random = np.random.default_rng(6)
    text = lambda n: " ".join(f"w{w}" for w in random.integers(0, 3, n))
    items = [(f"i{k}", text(int(random.integers(0, 14)))) for k in range(12)] + [("null", None)]
    docs = [(k, text(int(random.integers(0, 400)))) for k in range(40)]
    docs += [(100, docs[3][1]), (101, f"{docs[4][1]}, {items[0][1]}. {docs[5][1]}"), (102, None), (103, "")]
    expected = {}
    for doc, words in ((doc, re.findall(r"\w+", t or "")) for doc, t in docs):
        hit, found = set(), set()
        for item, window in ((i, re.findall(r"\w+", t or "")) for i, t in items):
            size = min(10, len(window))
            for start in range(max(0, len(window) - size) + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == window[start:start + size]:
                        found.add(item)
                        hit.update(range(at, at + size))
        expected[doc] = len(words), len(hit), sorted(found)
    got = decontaminate.search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                         spark.createDataFrame(items, "item_id string, text string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()} == expected


def test_index_is_read_in_small_parts(spark, tmp_path):
    numbers = F.transform(F.sequence(F.lit(0), F.lit(440_000)), lambda i: F.xxhash64("id", i).cast("string"))
    docs = spark.range(0, 3, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(numbers, " ").alias("text"))
    assert decontaminate.write_index(docs, str(tmp_path / "index")).count() == 3
    groups = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    assert [m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)] == [1, 1, 1]


def test_near_copies_link_like_brute_force(spark, nothing):
    base = [f"t{i}" for i in range(100)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:-2] + ["x", "y"]), " ".join(["q"] + base[1:]),
             " ".join(base[:50]), " ".join(base[:94]), " ".join(base[:89]), "", None, "t1 t2", "T1\tt2", "t1"]
    rows = [(i + 5, t) for i, t in enumerate(texts)] + [(3, " ".join(base[:89]))]
    sets = {}
    for doc, text in rows:
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == {(d, len(sets[d]), label[d]) for d in sets}
    assert shingle_join.similar_documents(nothing).count() == 0


def test_group_of_near_copies_links_like_brute_force(spark):
    random = np.random.default_rng(3)
    texts = []
    for i in range(150):  # made-up copies of one text, with one to four words changed
        words = [f"t{j}" for j in range(150)]
        for j in random.choice(150, 1 + i % 4, replace=False):
            words[j] = f"x{random.integers(0, 1000)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[j:j + 3]) for j in range(len(w) - 2)} for w in map(str.split, texts)]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    assert 1 < len(set(label)) < len(label)
    got = shingle_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(label))


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = language.document_languages(spark, data_dir).join(docs, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in language.identify(odd, {"en": b" the and"}).collect()} == {("und", 0.0)}


def test_toxicity_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = toxicity.document_toxicity(spark, data_dir).join(labels, "doc_id").where("held_out")
    assert found.where("toxic = predicted").count() >= 0.9 * found.count()


def test_clauses_outweigh_words():
    scorer = toxicity.ClauseScorer({"idiot": 1.0})
    outcome = lambda text: {n for n, v in zip(toxicity.OUTCOMES, scorer.outcomes(text)) if v}
    assert outcome("you are an idiot.") == {"aimed"}
    assert outcome("nice day. he is not an idiot") == {"denied"}
    assert outcome("the paper wrote idiot") == {"reported"}
    assert outcome("i will kill you") == {"threat", "menace"}
    assert outcome("") == outcome("a fine day") == set()


def test_clauses_match_a_full_search_and_take_linear_time():
    scorer = toxicity.ClauseScorer({"idiot": 0.5, "fool": 0.25})
    random = np.random.default_rng(8)
    words = ["you", "idiot", "fools", "not", "kill", "said", "a", "day"]
    text = "".join(str(random.choice(words)) + str(random.choice([" ", " ", ", ", ". ", "?! ", "\n"])) for _ in range(5000))
    expected = np.zeros(len(toxicity.OUTCOMES))
    for clause in re.split(r"[.!?;:\n]+", text):
        expected += scorer.outcomes(clause)
    assert np.allclose(scorer.outcomes(text), expected) and expected.any()
    seconds = []
    for n in (10_000, 80_000):
        start = time.process_time()
        scorer.outcomes("you idiot. " * n)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 24 * max(seconds[0], 0.01)


def test_toxicity_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "you idiot")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    terms, weights = toxicity.learn(docs, labels)
    assert [r["score"] < 0.3 for r in toxicity.outcome_rows(docs, terms, weights).collect()] == [True] * 4
    assert toxicity.outcome_rows(docs.where("false"), terms, weights).count() == 0
    assert toxicity.learn(docs.where("false"), labels.where("false"))[0] == {}


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_shingle_sets_share_a_key(percent):
    random = np.random.default_rng(5)
    counts = random.integers(0, 50, 1 << shingle_join.COUNT_BITS)
    for size in [*range(1, 60), 200, 1000, 5000]:
        for _ in range(5):
            both = random.integers(0, 1 << 64, size, np.uint64, endpoint=False)
            other = (size * (100 - percent)) // percent
            split = int(random.integers(0, other + 1))
            extra = random.integers(0, 1 << 64, other, np.uint64, endpoint=False)
            a, b = np.union1d(both, extra[:split]), np.union1d(both, extra[split:])
            assert 100 * size >= percent * (size + other)
            keys = [shingle_join.rare_keys(s, counts, percent) for s in (a, b)]
            assert np.array_equal(a, b) or np.intersect1d(*keys).size


def test_corpus_drops_copies_with_four_fifths_of_their_passages(spark):
    base = [f"t{i}" for i in range(104)]  # 100 shingles of 5 words
    rows = [(1, " ".join(base)), (2, " ".join(base + [f"new{i}" for i in range(25)])),
            (3, " ".join(base + [f"other{i}" for i in range(26)])), (4, "something else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Of the union document 2 shares 100 of 125 shingles with the first, document 3 100 of 126.
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3, 4}


@pytest.mark.parametrize("special", [True, False])
def test_encoder_equals_the_tokenizer_on_any_mix_of_marks_and_spaces(special):
    with open(tokenizer_file(), encoding="utf-8") as f:
        vocabulary = f.read()
    encoder, tokenizer = TokenEncoder(vocabulary, special), Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = not special
    # Made-up texts of letters, marks, all kinds of white space and special tokens.
    draw = random.Random(1)
    parts = [*"ab'sStl  \n\n\t\r.,!?1²9éß漢ª 　 \u0085\x1c\x1f\x0b\x00\x7f😀éʼſ", "'ll", "<|endoftext|>", " the", ".\n"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(5000))]
    ids, counts = encoder.encode(pa.array(texts).slice(1), 2)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [ids_of(tokenizer, t, 2) for t in texts[1:]]
    assert (encoder.counts(pa.array(texts))[1:] == counts - 1).all()


def test_encoder_learns_a_word_once_whatever_stands_beside_it():
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = TokenEncoder(f.read())
    names = [a + b for a in "bdfgk" for b in ("ane", "ile", "ore", "ume")]
    encoder.encode(pa.array([f"So {a}.\n{b}, {a}" for a in names for b in names]))
    assert len(encoder.known) <= 2 * len(names) + 5


def test_encoder_forgets_words_that_came_once_and_keeps_common_ones():
    with open(tokenizer_file(), encoding="utf-8") as f:
        vocabulary = f.read()
    encoder, tokenizer = TokenEncoder(vocabulary, remember=500), Tokenizer.from_str(vocabulary)
    for turn in range(6):
        # Made-up texts: a few common words between many that never come again.
        names = ["".join(chr(97 + int(d)) for d in str(10 ** 6 * (turn + 1) + i)) for i in range(400)]
        texts = [f"the {a} of the {b}" for a, b in zip(names[::2], names[1::2])]
        ids, counts = encoder.encode(pa.array(texts), 2)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [ids_of(tokenizer, t, 2) for t in texts]
        assert len(encoder.known) < 1000 and (turn < 2 or {"the", " of", " the"} <= set(encoder.known))
    encoder.encode(pa.array(["one"]))
    assert len(encoder.known) < 10 and " of" in encoder.known


def test_shingle_counts_add_up_over_many_tasks_in_small_pieces(spark):
    texts = [f"{a} {b} {c} {a}" for a in ("one", "two", "six") for b in "xyz" for c in "pqr"] * 3
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    one, many = (shingle_join.shingle_counts(docs.repartition(n)) for n in (1, 20))
    assert (one == many).all() and one.sum() == 2 * len(texts)
    # Spark puts 10,000 rows into an Arrow batch.
    assert 10_000 * 4 * len(one) / shingle_join.COUNT_PARTS < 32 << 20
