"""Score texts for toxicity with a weighted finite-state grammar.

Words of a clause become symbols (insult, threat, target, negation, report).
Small transducers rewrite the symbols in turn: a negated insult is "denied",
one after a verb of saying is "reported", one in a clause with a target is
"aimed".  Their composition reads a clause once.  Which words insult, and what
each outcome weighs, is learned from labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices
from tabprep.sources.tables import load_table

# Closed word classes in English, German, French and Spanish.
CLASSES = {
    "negation": "not no never nobody isn't aren't don't nicht kein keine nie pas jamais aucun nunca ni",
    "report": "said says wrote called quoted claims sagte schrieb nannte dit écrit appelle dijo escribió llamó",
    "target": "you your you're he she they them du dein ihr sie tu toi vous ils elle tú usted ellos",
    "threat": "kill hurt destroy beat burn stab shoot töten schlagen tuer frapper matar golpear",
}
OUTCOMES = ["insult", "threat", "denied", "reported", "aimed", "menace"]
CLAUSE = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
LABELLED_ROWS = 20_000
MAX_TERMS = 5_000

Step = Callable[[object, str], tuple[object, str]]


class Transducer:
    """A deterministic transducer as a table: (state, symbol) to (state, output)."""

    def __init__(self, step: Step, start: object, alphabet: Iterable[str]):
        self.start, self.table, open_ = start, {}, [start]
        self.outputs = set()
        while open_:
            state = open_.pop()
            for symbol in alphabet:
                if (state, symbol) not in self.table:
                    after, output = self.table[state, symbol] = step(state, symbol)
                    self.outputs.add(output)
                    if not any((after, s) in self.table for s in alphabet):
                        open_.append(after)

    def then(self, step: Step, start: object, alphabet: Iterable[str]) -> "Transducer":
        """Composition: the next transducer reads what this one writes."""
        following = Transducer(step, start, self.outputs)

        def both(state, symbol):
            mine, output = self.table[state[0], symbol]
            other, output = following.table[state[1], output]
            return (mine, other), output

        return Transducer(both, (self.start, start), alphabet)


def _deny(left: int, symbol: str) -> tuple[int, str]:
    """A negation reaches over the next three words."""
    if symbol == "negation":
        return 3, symbol
    return (0, "denied") if left and symbol in ("insult", "threat") else (max(0, left - 1), symbol)


def _report(told: bool, symbol: str) -> tuple[bool, str]:
    """What follows a verb of saying is someone else's."""
    return told or symbol == "report", "reported" if told and symbol in ("insult", "threat") else symbol


def _aim(seen: str, symbol: str) -> tuple[str, str]:
    """Insults and threats that share their clause with a target, in either order."""
    aimed = {"insult": "aimed", "threat": "menace"}
    if symbol == "target":
        return "target", aimed.get(seen, symbol)
    if symbol in aimed:
        return (seen, aimed[symbol]) if seen == "target" else (symbol, symbol)
    return seen, symbol


def grammar() -> Transducer:
    alphabet = ["other", "insult", *CLASSES]
    return Transducer(_deny, 0, alphabet).then(_report, False, alphabet).then(_aim, "", alphabet)


class ClauseScorer:
    """Sums the weights of each outcome over the clauses of a text."""

    def __init__(self, terms: dict[str, float]):
        self.symbols = {w: name for name, line in CLASSES.items() for w in line.split()}
        self.terms, self.grammar = terms, grammar()
        self.lengths = sorted({len(t) for t in terms})
        self.finder = ahocorasick.Automaton()
        for word in [*terms, *CLASSES["threat"].split()]:
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def symbol(self, word: str) -> tuple[str, float]:
        """Class of a word and, for insults, the weight of its stem."""
        for n in self.lengths:
            if word[:n] in self.terms:
                return "insult", self.terms[word[:n]]
        return self.symbols.get(word, "other"), 1.0

    def outcomes(self, text: str) -> np.ndarray:
        """``text`` is lower case.  Clauses without insult or threat are passed over."""
        found, done = np.zeros(len(OUTCOMES)), -1
        for end, length in self.finder.iter(text):
            if end < done or end >= length and text[end - length].isalpha():
                continue
            # The clause before ended with a mark: nothing before that has to be searched again.
            begin = max(text.rfind(mark, max(done, 0), end) for mark in ".!?;:\n") + 1
            after = CLAUSE.search(text, end)
            done = after.start() if after else len(text)
            state = self.grammar.start
            for word in WORD.findall(text, begin, done):
                symbol, weight = self.symbol(word)
                state, outcome = self.grammar.table[state, symbol]
                if outcome in OUTCOMES:
                    found[OUTCOMES.index(outcome)] += weight
        return found


def learn_terms(labelled: DataFrame, least_share: float = 0.01, least_odds: float = 3.0) -> dict[str, float]:
    """Word stems that mark toxic texts, with weights up to 1.

    Stems are the first 3 to 12 letters of words, so that inflected forms count
    together.  A term occurs in ``least_share`` of the toxic texts, after at
    least ten different words, so that a text copied many times teaches
    nothing, and its log odds against other texts are ``least_odds`` or more.  If over
    ``MAX_TERMS`` terms qualify, those in the most toxic texts are taken.
    """

    def count(batches):
        for batch in batches:
            for rows in text_slices(batch):
                found: dict[str, list[int]] = {}
                for toxic, text in zip(rows["toxic"].to_pylist(), pc.utf8_lower(rows["text"]).to_pylist()):
                    stems: dict[str, int] = {}
                    words = WORD.findall(text)
                    for before, word in set(zip(["", *words], words)):
                        mark = 1 << zlib.crc32(before.encode()) % 63
                        for n in range(3, min(len(word), 12) + 1):
                            stems[word[:n]] = stems.get(word[:n], 0) | mark
                    for stem, marks in stems.items():
                        sums = found.setdefault(stem, [0, 0, 0])
                        sums[toxic] += 1
                        sums[2] |= marks * toxic
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(
                    pa.array([x[i] for x in found.values()], pa.int64()) for i in range(3))],
                    ["stem", "good", "bad", "marks"])

    sizes = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, others = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    counts = (labelled.select("toxic", "text").mapInArrow(count, "stem string, good bigint, bad bigint, marks bigint")
              .groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"),
                                   F.bit_count(F.bit_or("marks")).alias("contexts")))
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (others + 1))
    rows = (counts.withColumn("odds", odds)
            .where((F.col("bad") >= max(5, least_share * toxic)) & (F.col("contexts") >= 10)
                   & (F.col("odds") >= least_odds))
            .orderBy(F.desc("bad"), F.desc(F.length("stem")), "stem").limit(MAX_TERMS).collect())
    found = {r["stem"]: r for r in rows}
    # A longer stem is better if it has the same texts, or most of them and clearly higher odds.
    for longer in rows:
        for n in range(3, len(longer["stem"])):
            stem = found.get(longer["stem"][:n])
            if stem and (longer["bad"] == stem["bad"] or longer["bad"] >= 0.7 * stem["bad"]
                         and longer["odds"] > stem["odds"] + 0.5):
                del found[stem["stem"]]
    # Forms of a stem that stays add nothing.
    return {stem: min(1.0, r["odds"] / 6) for stem, r in found.items()
            if not any(stem[:n] in found for n in range(3, len(stem)))}


def outcome_rows(docs: DataFrame, terms: dict[str, float], weights: np.ndarray | None = None) -> DataFrame:
    """Outcome sums of every text, or with ``weights`` (the last for the
    intercept) the ``score`` as a probability; a null text is empty."""

    def read(batches):
        scorer = ClauseScorer(terms)
        for batch in batches:
            for rows in text_slices(batch):
                texts = pc.utf8_lower(pc.fill_null(rows["text"], "")).to_pylist()
                found = np.log1p(np.stack([scorer.outcomes(t) for t in texts]))
                if weights is None:
                    values = pa.array(found.tolist(), pa.list_(pa.float64()))
                else:
                    values = pa.array(1 / (1 + np.exp(-(found @ weights[:-1] + weights[-1]))))
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in rows.schema.names if c != "text"), values],
                                                 [*(c for c in rows.schema.names if c != "text"), "score"])

    fields = ", ".join(f"{n} {t}" for n, t in docs.dtypes if n != "text")
    return docs.mapInArrow(read, f"{fields}, score {'array<double>' if weights is None else 'double'}")


def fit_weights(outcomes: np.ndarray, toxic: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Logistic regression with a ridge penalty by Newton's method; intercept last."""
    x = np.column_stack([outcomes, np.ones(len(outcomes))])
    w, penalty = np.zeros(x.shape[1]), np.diag([ridge] * outcomes.shape[1] + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (toxic - p) - penalty @ w)
        w += np.clip(step, -3, 3)
    return w


def learn(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> tuple[dict[str, float], np.ndarray]:
    """Terms and weights from about ``rows`` labelled documents, chosen by a hash
    of the id.  A document with several labels is toxic if one says so.  Without
    labels there are no terms and every score is low."""
    labels = labels.where("toxic is not null and doc_id is not null")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = (labels.where(draw < rows / max(labels.count(), 1)).groupBy("doc_id")
              .agg(F.when(F.max("toxic") > 0, 1).otherwise(0).alias("toxic")))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    terms = learn_terms(labelled)
    found = outcome_rows(labelled.select("toxic", "text"), terms).collect()
    if not found:
        return terms, np.array([0.0] * len(OUTCOMES) + [-4.0])
    return terms, fit_weights(np.array([r["score"] for r in found]), np.array([r["toxic"] for r in found], float))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every document, learned from labels of three quarters of them."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    terms, weights = learn(docs, load_table(spark, data_dir, "labels").where(~held_out()))
    return outcome_rows(docs, terms, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
