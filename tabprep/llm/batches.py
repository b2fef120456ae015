"""Helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, so that
    memory does not depend on how many long texts arrive together.  A single
    longer text forms a run of its own."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(edges, edges[1:]):
        yield batch.slice(lo, hi - lo)
    # Workers are kept for later tasks; what a batch took goes back to the system.
    pa.default_memory_pool().release_unused()


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every span, one span after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def words(texts: pa.Array, word_bytes: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts (null: none), dictionary-encoded, and each text's
    count.  ``word_bytes`` maps every byte to one of a word or to a space."""
    clean = [b"" if t is None else t.encode().translate(word_bytes) for t in texts.to_pylist()]
    split = pc.split_pattern(pa.array(clean, pa.binary()).cast(pa.string()), " ")
    flat, parents = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(flat, "")
    counts = np.bincount(parents[real.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return flat.filter(real).dictionary_encode(), counts


def worker_cached(key: str, make: Callable):
    """``make()``, kept for the next tasks of the same Python worker process.

    Only the value of the latest key is kept, so a worker never holds what an
    earlier job needed.
    """
    store = sys.modules.setdefault("tabprep_worker_cache", types.ModuleType("tabprep_worker_cache"))
    if getattr(store, "key", None) != key:
        store.value = None
        store.value, store.key = make(), key
    return store.value
