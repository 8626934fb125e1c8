"""Words of a text as the corpus operators count them, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case, as UTF-8; none for a null text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    values = np.empty(len(words), dtype=object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on all input bits."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
