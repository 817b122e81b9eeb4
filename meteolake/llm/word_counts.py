"""Words of many texts counted at once, as the rows of a sparse matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class SparseCounts:
    """One row per text: where its entries end, and each entry's column (a place in `words`) and count."""

    row_ends: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    words: pa.StringArray


def count_words(texts: pa.StringArray) -> SparseCounts:
    """Count the runs without ASCII white space in every text; texts must not be null."""
    split = pc.ascii_split_whitespace(texts)
    owners, found = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy()), split.flatten()
    filled = pc.not_equal(found, "")
    coded = found.filter(filled).dictionary_encode()
    width = max(1, len(coded.dictionary))
    entries, counts = np.unique(owners[filled.to_numpy(zero_copy_only=False)] * width + coded.indices.to_numpy(), return_counts=True)
    return SparseCounts(np.searchsorted(entries, np.arange(1, len(texts) + 1) * width), entries % width, counts, coded.dictionary)


def translated(texts: pa.StringArray, table: bytes) -> pa.StringArray:
    """The texts with every byte replaced as the table says, all at once."""
    valid, offsets, data = texts.buffers()
    changed = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    return pa.StringArray.from_buffers(len(texts), offsets, changed, valid, texts.null_count, texts.offset)
