"""Hash every word of a batch of texts at once with NumPy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; ``A``-``Z`` count as ``a``-``z``.  UTF-8
never uses those bytes inside a longer character, so working on bytes gives
the same words as working on characters.

Each word gets a 64-bit polynomial hash over randomised byte values, finished
by a mixing step.  Two different words collide with a chance of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13  # 3 modulo 8, so powers of it keep their period long
_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_FOLDED[list(SPACES)] = 0

# A unit also ends between these two: every word splitter cuts there, and words
# then are the same unit with and without a comma after them.
_ALNUM = np.zeros(256, bool)
_ALNUM[[c for c in range(128) if chr(c).isalnum()]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b",.;:!?")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return self.up, self.down


_TABLE = _PowerTable()


@dataclass
class WordBatch:
    """Words of some consecutive texts: their hashes, and where each text's words begin.

    In unit mode a "word" is a unit: a word with the white space before it, the
    punctuation after a word, or the white space that ends a text.  Units joined
    in order give the text back.
    """

    first_row: int
    hashes: np.ndarray    # uint64, one per word
    bounds: np.ndarray    # int64, texts + 1: words of text i are bounds[i]:bounds[i + 1]
    starts: np.ndarray    # int64, byte position of each word in ``data``
    ends: np.ndarray      # int64, byte position after each word
    data: np.ndarray      # uint8, the texts' bytes

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def word(self, i: int) -> str:
        """The i-th word or unit as it stands in the text."""
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")

    def owner(self) -> np.ndarray:
        """For each word, the number of its text within this batch."""
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))


def word_batches(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES,
                 units: bool = False, fold: bool = True) -> Iterator[WordBatch]:
    """Cut an Arrow string array into runs of whole texts and hash their words.

    With ``units`` the hashed pieces are units (see :class:`WordBatch`).  Without
    ``fold`` the case of A-Z and the kind of white space count.

    A run holds about ``chunk_bytes`` bytes, or one text if that is longer, so
    memory follows the longest text and not the batch.  A null text has no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, 8 * texts.offset)
    data = (np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None
            else np.zeros(0, np.uint8))
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(n, max(end, row + 1))
        yield _hash_words(row, data[offsets[row]:offsets[end]],
                          offsets[row:end + 1] - offsets[row], units, fold)
        row = end


def _hash_words(row: int, data: np.ndarray, offsets: np.ndarray, units: bool,
                fold: bool) -> WordBatch:
    size = len(data)
    if size == 0:
        none = np.zeros(0, np.int64)
        return WordBatch(row, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64),
                         none, none, data)
    inside = _IS_WORD[data]
    edge = np.zeros(size + 1, bool)          # True where a text begins or ends
    edge[offsets] = True
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | edge[1:size]
    if units:
        finishes |= edge[1:]
        finishes[:-1] |= _ALNUM[data[:-1]] & _STOP[data[1:]]
        ends = np.flatnonzero(finishes) + 1
        starts = np.concatenate([[0], ends[:-1]])
    else:
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:size]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    up, down = _TABLE.upto(size)
    if fold and units and b"<|" in data.tobytes():
        fold = False          # special tokens such as <|endoftext|> are known by their case
    values = _FOLDED if fold else _BYTES
    if len(starts):
        hashes = np.add.reduceat(values[data] * up[:size], starts)
        hashes = mix(hashes * down[starts] + (ends - starts).astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    return WordBatch(row, hashes, np.searchsorted(starts, offsets), starts, ends, data)


_SHINGLE_FACTORS = np.random.default_rng(77).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, in rising order, of the word sequences of ``size`` words in one text.

    A text with fewer words counts as one sequence; without words there is none.
    """
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = words[:len(words) - size + 1] * _SHINGLE_FACTORS[0]
    for k in range(1, size):
        total = total + words[k:len(words) - size + 1 + k] * _SHINGLE_FACTORS[k]
    return np.unique(mix(total + np.uint64(size)))
