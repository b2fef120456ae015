"""Language identification by compression.

For each language a zstandard dictionary of raw sample text is kept; a text
belongs to the language whose dictionary makes it smallest.  Texts are
compressed in short blocks, so that the dictionary, not the text's own
beginning, explains most of every block.  Case, digits and punctuation are
taken out first: they tell more about the layout than about the language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices
from tabprep.sources.tables import load_table

SAMPLE_TEXTS = 400
SAMPLE_CHARS = 500
BLOCK = 2048
LEVEL = 3
UNKNOWN = "und"


def sample_texts(docs: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text of each ``lang``: a stretch of ``chars`` characters from about
    ``texts`` documents, chosen by a hash of their id and text.

    The driver gets ``texts * chars`` characters for each language, whatever the
    table's size.  Rows without a language or a letter are not used.  The
    languages come in the order of their number of documents.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    place = F.pmod(F.xxhash64("doc_id", F.length("text"), F.lit(1)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    start = F.floor(place * F.greatest(F.lit(1), F.length("text") - chars)).cast("int") + 1
    rows = (docs.join(F.broadcast(counts), "lang").where(draw < F.lit(float(texts)) / F.col("n"))
            .select("n", "lang", "doc_id", F.substring(F.col("text"), start, F.lit(chars)).alias("part"))
            .orderBy(F.desc("n"), "lang", "doc_id", "part").collect())
    samples: dict[str, list[str]] = {}
    for r in rows:
        samples.setdefault(r["lang"], []).append(r["part"])
    return {lang: b"".join(letters(pa.array(parts)).to_pylist()) for lang, parts in samples.items()}


def letters(texts: pa.Array) -> pa.Array:
    """Lower-case words alone, each after one space, as UTF-8."""
    words = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " ")
    return pc.binary_join_element_wise("", words, " ").cast(pa.binary())


class CompressionClassifier:
    """Compressed size of texts under the dictionary of every language."""

    def __init__(self, samples: dict[str, bytes], level: int = LEVEL):
        self.languages = list(samples)
        self.compressors = []
        for lang in self.languages:
            words = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(
                level=level, dict_data=words, write_content_size=False, write_dict_id=False))

    def sizes(self, texts: pa.Array) -> np.ndarray:
        """One row per text, one column per language, in bytes."""
        blocks, counts = [], np.zeros(len(texts), np.int64)
        for i, data in enumerate(letters(texts).to_pylist()):
            # Equal blocks: a short last one would say little.
            n = max(1, round(len(data) / BLOCK))
            edges = [len(data) * k // n for k in range(n + 1)]
            blocks += [data[a:b] for a, b in zip(edges, edges[1:])]
            counts[i] = n
        first = np.cumsum(counts) - counts
        return np.stack([np.add.reduceat(np.fromiter((len(c.compress(b)) for b in blocks), np.int64, len(blocks)),
                                         first) for c in self.compressors], 1)


def identify(docs: DataFrame, samples: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``confident`` to ``doc_id`` of every row.

    ``lang_pred`` is ``und`` with score 0 for a null text or one without a
    letter, and for all rows if there are no samples.  ``score`` grows from 0
    to 1 with the bytes that the best language saves over the next;
    ``confident`` is false when these are less than ``margin`` of the size.
    Equal sizes go to the language with more documents.
    """

    def classify(batches):
        model = CompressionClassifier(samples)
        for batch in batches:
            for rows in text_slices(batch):
                known = pc.fill_null(pc.match_substring_regex(rows["text"], r"\p{L}"), False)
                at = np.flatnonzero(known.to_numpy(zero_copy_only=False)) if samples else np.zeros(0, int)
                langs, score = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
                sure = np.zeros(len(rows), bool)
                if len(at):
                    sizes = model.sizes(rows["text"].take(pa.array(at)))
                    langs[at] = np.array(model.languages, object)[sizes.argmin(1)]
                    ordered = np.sort(sizes, 1)
                    saved = ordered[:, 1] - ordered[:, 0] if sizes.shape[1] > 1 else ordered[:, 0]
                    score[at], sure[at] = 1 - np.exp(-saved / 4), saved >= margin * ordered[:, 0]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(langs, pa.string()), pa.array(score), pa.array(sure)],
                    ["doc_id", "lang_pred", "score", "confident"])

    return docs.select("doc_id", "text").mapInArrow(
        classify, "doc_id bigint, lang_pred string, score double, confident boolean")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of the id, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = load_table(spark, data_dir, "documents")
    found = identify(docs, sample_texts(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "confident")
