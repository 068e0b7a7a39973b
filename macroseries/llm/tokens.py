"""Fast encoding of text columns with a byte-level BPE tokenizer file.

The tokenizer splits a text before it merges bytes, and no token crosses such a
split. Texts are cut here at places where the tokenizer always splits, whatever
surrounds them, but never inside the string of an added token; each distinct piece is encoded once per Python worker by the
``tokenizers`` library and its ids are copied to wherever the piece stands.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from macroseries.llm.words import SPACE, Slice, ragged_ranges, span_hashes

#: Name of the byte-level BPE file in the tokenizer folder.
BYTE_BPE = "byte_bpe_50k.json"
#: Distinct pieces that a worker remembers; beyond it, it starts afresh.
REMEMBERED = 1_500_000

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
ASCII = np.arange(256) < 128
#: First bytes of two-byte characters above U+00BF, none of which is white space.
TWO_BYTE_LEAD = (np.arange(256) >= 0xC3) & (np.arange(256) <= 0xDF)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


def cut_points(part: Slice) -> np.ndarray:
    """Byte positions at which the tokenizer splits in any surroundings.

    These are: after an ASCII letter, before any other ASCII byte; before a
    space or line feed that follows a visible character; and after a single
    line feed that follows a visible character, unless white space follows.
    """
    data = part.data
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 1:
        before, after = data[:-1], data[1:]
        cut[1:n] = LETTER[before] & ASCII[after] & ~LETTER[after]
        visible = ASCII[before] & ~SPACE[before] & (before > 0x20)
        visible[1:] |= (before[1:] >= 0x80) & (before[1:] < 0xC0) & TWO_BYTE_LEAD[data[:-2]]
        cut[1:n] |= visible & ((after == 0x20) | (after == 0x0A))
        if n > 2:
            single = visible[:-1] & (data[1:-1] == 0x0A) & ASCII[data[2:]] & (data[2:] > 0x20)
            cut[2:n] |= single
    cut[part.offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes slices of documents, remembering the ids of pieces it has met."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces and merge them into the sorted memory."""
        ids: list[int] = []
        lengths = np.empty(len(pieces), np.int64)
        for at in range(0, len(pieces), 20_000):
            encoded = self.tokenizer.encode_batch_fast(pieces[at:at + 20_000], add_special_tokens=False)
            for i, one in enumerate(encoded, at):
                own = one.ids
                lengths[i] = len(own)
                ids.extend(own)
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        self.pool = np.concatenate([self.pool, np.array(ids, np.uint32)])
        places = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, places, keys)
        self.starts = np.insert(self.starts, places, starts)
        self.lengths = np.insert(self.lengths, places, lengths)

    def _cuts(self, part: Slice, raw: bytes) -> np.ndarray:
        """The cut points of the slice, without those inside an added token."""
        cuts = cut_points(part)
        kept = np.ones(len(cuts), bool)
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                end = at + len(token)
                if np.searchsorted(part.offsets, at, "right") == np.searchsorted(part.offsets, end):  # within one document
                    kept[np.searchsorted(cuts, at, "right"):np.searchsorted(cuts, end)] = False
                at = raw.find(token, at + 1)
        return cuts[kept]

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice's documents, and the number of ids of each document."""
        if len(part.data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(part), np.int64)
        raw = part.data.tobytes()
        cuts = self._cuts(part, raw)
        starts, ends = cuts[:-1], cuts[1:]
        keys, first, place = np.unique(span_hashes(part.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        known = np.searchsorted(self.keys, keys)
        new = known == len(self.keys)
        new[~new] = self.keys[known[~new]] != keys[~new]
        if new.any():
            self._learn(keys[new], [raw[starts[i]:ends[i]].decode() for i in first[new]])
            known = np.searchsorted(self.keys, keys)
        lengths = self.lengths[known][place]
        ids = self.pool[ragged_ranges(self.starts[known][place], lengths)]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        per_document = np.diff(sums[np.searchsorted(starts, part.offsets)])
        return ids, per_document


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker; its memory outlives a task."""
    return Encoder(path)
