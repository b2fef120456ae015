"""Exact token ids of whole texts, encoding a repeated word only once.

Byte-level BPE never merges across the start of a word, a punctuation mark or a
line, so a text's ids are those of such units one after another.  Natural text
repeats its words: a batch is cut into units with numpy and dictionary-encoded
with Arrow, only units not seen before go to the tokenizer, and the ids are
gathered with numpy.  A unit that is one word goes to the tokenizer's BPE model at
once; its other steps would leave the word as it is.

A text may spell out a special token, such as the end of a document.  By the
tokenizers' default that is one id.  With ``special`` false it is encoded as
ordinary text, so that a document cannot end itself.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable
from itertools import chain, compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tabprep.llm.batches import spans, worker_cached

VOCABULARY = "byte_bpe_50k.json"
#: Words that go to the tokenizer at once; it holds some hundred bytes for each of their ids.
LEARN_WORDS = 10_000
#: Units that the tokenizer does not cut further.
WORD = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u01BA]+")
#: White space beyond ASCII joins white space after it, which a look at single bytes does not show.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][\x09-\x0D ]"
CONTROL, SPACE, LETTER, MARK, WIDE = range(5)
BYTE_KINDS = np.array([
    SPACE if b in b"\t\n\v\f\r " else CONTROL if b < 32 or b == 127 else WIDE if b > 127
    else LETTER if chr(b).isalpha() else MARK for b in range(256)], np.uint8)


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Whether a unit starts at each byte of UTF-8 text: at white space after anything else,
    at a mark or digit after a letter, and after a line break that stands alone."""
    kind = BYTE_KINDS[data]
    solid = kind > SPACE
    starts = np.zeros(len(data), bool)
    starts[1:] = (kind[1:] == SPACE) & solid[:-1] | (kind[1:] == MARK) & (kind[:-1] == LETTER)
    starts[2:] |= solid[:-2] & (data[1:-1] == 10) & solid[2:] & (kind[2:] != WIDE)
    return starts


def tokenizer_file(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder_factory(spark, path: str | None = None, special: bool = True) -> Callable[[], "TokenEncoder"]:
    """Read the vocabulary once on the driver; tasks get it as a broadcast
    (a vocabulary file has a fixed size, about 2 MB)."""
    with open(path or tokenizer_file(), encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    key = f"tokens-{uuid.uuid4().hex}"
    return lambda: worker_cached(key, lambda: TokenEncoder(shared.value, special))


class TokenEncoder:
    """Encodes batches of texts.  After a batch that took it beyond ``remember`` words, it keeps
    those that came more than once."""

    def __init__(self, vocabulary: str, special: bool = True, remember: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = not special
        spec = json.loads(vocabulary)
        pre = spec.get("pre_tokenizer") or {}
        self.by_word = (pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                        and not pre.get("add_prefix_space") and not spec.get("normalizer"))
        self.added = [t["content"] for t in spec.get("added_tokens") or []]
        self.model = self.tokenizer.model
        # The model reads every byte as a letter of its own.
        sample = "\n " + "".join(map(chr, range(0x41, 0x7B))) + "".join(map(chr, range(0xC0, 0x200)))
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(sample)[0][0]
        self.letters = dict(zip(sample.encode(), spelled))
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)
        self.again = np.zeros(0, bool)

    def _forget_rare(self) -> None:
        """Most words of a text come once; the common ones are few."""
        kept = np.flatnonzero(self.again)
        if len(kept) > self.remember // 2:
            return self._forget()
        self.pool = self.pool[spans(self.starts[kept], self.lengths[kept])]
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.known = {word: i for i, word in enumerate(compress(self.known, self.again.tolist()))}
        self.again = np.zeros(len(kept), bool)

    def _raw(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's count."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))
        return flat, counts

    def _learn(self, units: list[str]) -> None:
        whole = [found is not None for found in map(WORD.fullmatch, units)]
        plain, odd = list(compress(units, whole)), [u for u, word in zip(units, whole) if not word]
        spelled = "\n".join(plain).encode().decode("latin-1").translate(self.letters).split(self.letters[10])
        tokens = list(map(self.model.tokenize, spelled if plain else []))
        counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32, int(counts.sum()))
        odd_flat, odd_counts = self._raw(odd)
        lengths = np.concatenate([counts, odd_counts])
        self.known.update(zip(plain + odd, range(len(self.known), len(self.known) + len(units))))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.pool = np.concatenate([self.pool, flat, odd_flat])

    def _units(self, texts: pa.Array):
        """Start and length in the pool of ids of every unit, and the position of each text's
        first unit.  An empty text is one empty unit."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        whole = pc.match_substring_regex(texts, WIDE_SPACE)
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        cut = unit_starts(np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]])
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            cut[ends[i] - ends[0]:ends[i + 1] - ends[0]] = False
        cut[(ends[:-1] - ends[0])[np.diff(ends) > 0]] = False
        inner = np.flatnonzero(cut).astype(np.int32) + ends[0]
        first = np.searchsorted(inner, ends[:-1]) + np.arange(len(texts))
        edges = np.insert(inner, np.searchsorted(inner, ends), ends)
        coded = pa.Array.from_buffers(pa.string(), len(edges) - 1, [None, pa.py_buffer(edges), data]).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.remember:
            self._forget_rare()
        new, n_old = [u for u in distinct if u not in self.known], len(self.known)
        for i in range(0, len(new), LEARN_WORDS):
            self._learn(new[i:i + LEARN_WORDS])
        where = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.again = np.append(self.again, np.zeros(len(new), bool))
        self.again[where[where < n_old]] = True
        at = coded.indices.to_numpy()
        return self.starts[where][at], self.lengths[where][at], first

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text (null: none)."""
        if not len(texts):
            return np.zeros(0, np.int64)
        if not self.by_word:
            return self._raw(pc.fill_null(texts, "").to_pylist())[1]
        _, lengths, first = self._units(texts)
        return np.add.reduceat(lengths, first)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) one text after another, and the count of each text;
        ``end_id`` is appended to every text."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if self.by_word:
            starts, lengths, first = self._units(texts)
            ids, counts = self.pool[spans(starts, lengths)], np.add.reduceat(lengths, first)
        else:
            ids, counts = self._raw(pc.fill_null(texts, "").to_pylist())
        if end_id is not None:
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
        return ids, counts
