"""Words of whole batches of texts: every distinct word is looked at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 3_000_000


def parts(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of ``texts`` of about :data:`PART_BYTES`, each with its first place, to bound memory."""
    width = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = [0, *(np.nonzero(np.diff(np.cumsum(width) // PART_BYTES))[0] + 1), len(texts)]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        if hi > lo:
            yield int(lo), texts[lo:hi]


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's text number and its code, and the distinct words by code.

    A word is the letters of what white space separates, in lower case.
    """
    split = pc.utf8_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    seen = pc.list_flatten(split).dictionary_encode()
    letters = pc.replace_substring_regex(pc.utf8_lower(seen.dictionary), r"[^\p{L}]+", "").dictionary_encode()
    code = letters.indices.to_numpy(zero_copy_only=False)[seen.indices.to_numpy(zero_copy_only=False)]
    if len(letters.dictionary):
        some = pc.not_equal(letters.dictionary, "").to_numpy(zero_copy_only=False)[code]
        text, code = text[some], code[some]
    return text, code, letters.dictionary
