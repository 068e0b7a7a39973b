"""Scanning of text columns."""

import tracemalloc

import numpy as np
import pyarrow as pa

from macroseries.llm.toxicity import SIGN_BYTES, text_features
from macroseries.llm.words import slices


def test_memory_of_a_scan_does_not_grow_with_the_column():
    texts = pa.array(["You said 3 words, or a few more. " * 60] * 4_000)  # 8 MB
    tracemalloc.start()
    try:
        assert sum(len(text_features(part, np.zeros(0, np.uint64))) for part in slices(texts, SIGN_BYTES)) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100e6
