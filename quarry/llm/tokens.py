"""Encode whole texts with a public tokenizer file, each distinct word only once.

Sub-word tokenizers cut a text at white space before they merge anything, so
the ids of a text are the ids of its units (a word with the white space before
it) in order.  A unit is encoded by the ``tokenizers`` library when a worker
first meets it; later texts take its ids from a table of bounded size.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarry.llm.words import WordBatch, word_batches

# Other Unicode white space right before plain white space joins both into one
# run, which a cut into units would split.  Such texts are encoded in one piece.
_JOINED_RUN = ("[\x1c-\x1f\u0085  ᠎ -     　]"
               "[ \t-\r]")

EncodeUnits = Callable[[list[str]], list[list[int]]]


@dataclass
class TokenBatch:
    """Token ids of some consecutive texts; text i has ids[bounds[i]:bounds[i + 1]]."""

    first_row: int
    ids: np.ndarray
    bounds: np.ndarray


def library_encoder(path: str) -> EncodeUnits:
    """Encode units with the tokenizers library, without special tokens around them.

    A unit of plain letters is one piece for every word splitter, so it goes
    straight to the library's merging model; all others take the full way.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge = tokenizer.model.tokenize
    normal = tokenizer.normalizer.normalize_str(" Ab") if tokenizer.normalizer else " Ab"
    piece = tokenizer.pre_tokenizer.pre_tokenize_str(normal)[0][0]
    folds, space = piece.endswith("ab"), piece[:-2]     # space: how a piece shows its blank

    def encode(units: list[str]) -> list[list[int]]:
        out: list[list[int]] = []
        rest: list[int] = []
        for k, unit in enumerate(units):
            word = unit[1:] if unit[0] == " " else unit
            if word.isalpha() and word.isascii():
                word = word.lower() if folds else word
                out.append([t.id for t in merge(word if len(word) == len(unit) else space + word)])
            else:
                out.append([])
                rest.append(k)
        full = tokenizer.encode_batch_fast([units[k] for k in rest], add_special_tokens=False)
        for k, encoding in zip(rest, full):
            out[k] = encoding.ids
        return out
    return encode


class UnitEncoder:
    """Token ids of texts, looked up per unit in a table of about ``max_units`` entries.

    Set ``fold`` for tokenizers that lower-case their input.
    """

    def __init__(self, encode: EncodeUnits, fold: bool = False, max_units: int = 400_000) -> None:
        self.encode_units = encode
        self.fold = fold
        self.max_units = max_units
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.begins = np.zeros(1, np.int64)      # slot s: flat[begins[s]:begins[s + 1]]
        self.flat = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[TokenBatch]:
        """Yield the ids of all texts in order; a null text has no tokens."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = pc.match_substring_regex(texts, _JOINED_RUN).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(odd)
        begin = 0
        for row in [*cuts.tolist(), len(texts)]:
            for batch in word_batches(texts.slice(begin, row - begin), units=True,
                                      fold=self.fold):
                out = self._lookup(batch)
                out.first_row += begin
                yield out
            if row < len(texts):
                ids = np.array(self.encode_units([texts[row].as_py()])[0], np.uint32)
                yield TokenBatch(row, ids, np.array([0, len(ids)]))
            begin = row + 1

    def _lookup(self, batch: WordBatch) -> TokenBatch:
        if len(self.slots) > self.max_units:
            self._clear()
        coded = pa.array(batch.hashes).dictionary_encode()
        which = coded.indices.to_numpy()
        keys = coded.dictionary.to_pylist()
        slots = np.fromiter(map(self.slots.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            first = np.empty(len(keys), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            slots[new] = self._learn([keys[k] for k in new],
                                     [batch.word(i) for i in first[new].tolist()])
        slot = slots[which]
        begins = self.begins[slot]
        lengths = self.begins[slot + 1] - begins
        total = np.concatenate([[0], np.cumsum(lengths)])
        where = np.repeat(begins - total[:-1], lengths) + np.arange(total[-1])
        return TokenBatch(batch.first_row, self.flat[where], total[batch.bounds])

    def _learn(self, keys: list[int], units: list[str]) -> np.ndarray:
        encoded = self.encode_units(units)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        slots = len(self.slots) + np.arange(len(keys))
        self.slots.update(zip(keys, slots.tolist()))
        self.flat = np.concatenate([self.flat, np.fromiter(
            (i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(lengths)])
        return slots


def folds_case(path: str) -> bool:
    """Whether a tokenizer gives the same ids for words that differ in case or white space."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(" Ab").ids == tokenizer.encode("\nab").ids


_ENCODERS: dict[str, UnitEncoder] = {}


def shared_encoder(path: str) -> UnitEncoder:
    """One encoder for each tokenizer file in a Python worker, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = UnitEncoder(library_encoder(path), folds_case(path))
    return _ENCODERS[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
