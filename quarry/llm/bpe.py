"""Byte-pair encoding by guess and check, and decoding.

For each distinct word:

1. a greedy longest match proposes tokens,
2. every adjacent pair of proposed tokens is tested for compatibility, all
   words of a batch at once,
3. words with an incompatible pair go through exact merging.

Two tokens are compatible if no merge crosses their boundary while they are
built.  A merge of rank m between a right-edge part ``a`` of the left token and
a left-edge part ``b`` of the right token happens if it comes before ``a`` and
``b`` are merged into something larger.  A sequence whose pairs are all
compatible is the result of the merges in their order.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.tokens import UnitEncoder, folds_case

_NEVER = np.iinfo(np.int64).max
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


class BpeCodec:
    """Encoder and decoder for one byte-pair vocabulary in a tokenizers JSON file.

    The file's own normaliser and word splitter are used for words outside
    printable ASCII; merging is done here.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.texts = [""] * size
        for text, i in [*self.ids.items(), *self.special.items()]:
            self.texts[i] = text
        self.names = pa.array(self.texts, pa.string())
        self.longest = max(map(len, self.ids))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.left = np.full(size, -1, np.int64)     # parts of each merged token
        self.right = np.full(size, -1, np.int64)
        self.rank = np.full(size, -1, np.int64)
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            x, y, z = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges[x, y] = rank, z
            self.left[z], self.right[z], self.rank[z] = x, y, rank
        keys = np.array([x << 32 | y for x, y in self.merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.known: dict[int, bool] = {}
        self.sound = self._sound_tokens()
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    # -- compatibility ---------------------------------------------------------

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray, joined: bool = False) -> np.ndarray:
        """For each pair of tokens, whether no merge crosses their boundary.

        With ``joined`` the merge of the two whole tokens is allowed.
        """
        good = np.ones(len(left), bool)
        rows, a, a_until = np.arange(len(left)), left.copy(), np.full(len(left), _NEVER)
        top_a = True
        while len(rows):
            sub, b, b_until = np.arange(len(rows)), right[rows], np.full(len(rows), _NEVER)
            top_b = True
            while len(sub):
                if not (joined and top_a and top_b):
                    m = self._pair_rank(a[sub], b)
                    # Of two equal merges the left one goes first.
                    crosses = (m < a_until[sub]) & (m <= b_until) & (m != _NEVER)
                    good[rows[sub[crosses]]] = False
                more = self.left[b] >= 0
                b_until, b, sub, top_b = self.rank[b[more]], self.left[b[more]], sub[more], False
            more = (self.right[a] >= 0) & good[rows]
            a_until, a, rows, top_a = self.rank[a[more]], self.right[a[more]], rows[more], False
        return good

    def _sound_tokens(self) -> np.ndarray:
        """Tokens that merging really builds from their own characters."""
        made = np.flatnonzero(self.left >= 0)
        sound = np.ones(len(self.left), bool)
        sound[made] = self.compatible(self.left[made], self.right[made], joined=True)
        for z in made[np.argsort(self.rank[made])].tolist():
            sound[z] &= sound[self.left[z]] and sound[self.right[z]]
        return sound

    # -- encoding --------------------------------------------------------------

    def pieces(self, unit: str) -> list[str]:
        """Split a unit into the pieces within which merges happen."""
        if unit.isascii():
            plain = unit.strip(" \t\n\r\v\f").lower()
            if plain.isprintable():
                return _PLAIN_PIECES.findall(plain)
        return [p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(unit))]

    def greedy(self, piece: str) -> list[int] | None:
        """Longest token at each place, or None if some place has none."""
        out, at, n, ids = [], 0, len(piece), self.ids
        whole = piece + self.suffix
        while at < n:
            token = ids.get(whole[at:]) if n - at <= self.longest else None
            if token is not None:
                out.append(token)
                return out
            for end in range(min(n - 1, at + self.longest), at, -1):
                token = ids.get(piece[at:end])
                if token is not None:
                    break
            else:
                return None
            out.append(token)
            at = end
        return out

    def merge(self, piece: str) -> list[int]:
        """Exact merging: the lowest rank first, of equal ranks the leftmost."""
        symbols = [*piece[:-1], piece[-1] + self.suffix] if piece else []
        ids = [self.ids[s] for s in symbols if s in self.ids]
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(self.merges[p][0], i) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else -1
            found = self.merges.get((ids[i], ids[j])) if j >= 0 else None
            if found is None or found[0] != rank:
                continue
            ids[i], ids[j], after[i] = found[1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (pair := self.merges.get((ids[x], ids[y]))):
                    heapq.heappush(heap, (pair[0], x))
        return [i for i in ids if i >= 0]

    def encode_units(self, units: list[str]) -> list[list[int]]:
        """Token ids of each unit; all units' guesses are checked together."""
        owners: list[int] = []
        pieces: list[str] = []
        out: list[list[int]] = [[] for _ in units]
        for k, unit in enumerate(units):
            if "<" in unit and self.special_pattern.search(unit):
                for part in self.special_pattern.split(unit):
                    if part in self.special:
                        out[k].append(self.special[part])
                    else:
                        out[k] += [i for p in self.pieces(part) for i in self.merge(p)]
                continue
            for piece in self.pieces(unit):
                owners.append(k)
                pieces.append(piece)
        guesses = [self.greedy(p) for p in pieces]
        lengths = np.array([len(g or ()) for g in guesses], np.int64)
        flat = np.fromiter((i for g in guesses for i in g or ()), np.int64, int(lengths.sum()))
        piece_of = np.repeat(np.arange(len(pieces)), lengths)
        bad = lengths == 0
        bad[piece_of[~self.sound[flat]]] = True
        inner = np.flatnonzero(piece_of[1:] == piece_of[:-1])
        bad[piece_of[inner[~self._check(flat[inner], flat[inner + 1])]]] = True
        for k, piece, guess, failed in zip(owners, pieces, guesses, bad.tolist()):
            out[k] += self.merge(piece) if failed else guess
        return out

    def _check(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, which = np.unique(left << 32 | right, return_inverse=True)
        keys = pairs.tolist()
        new = np.array([k for k in keys if k not in self.known], np.int64)
        if len(new):
            if len(self.known) > 2_000_000:
                self.known.clear()
                new = pairs
            self.known.update(zip(new.tolist(),
                                  self.compatible(new >> 32, new & 0xFFFFFFFF).tolist()))
        return np.array([self.known[k] for k in keys], bool)[which]

    # -- decoding --------------------------------------------------------------

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of the tokens of each list, joined by single spaces."""
        names = self.names.take(ids.flatten())
        counts = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, names), " ")


_CODECS: dict[str, tuple[BpeCodec, UnitEncoder]] = {}


def codec(path: str) -> tuple[BpeCodec, UnitEncoder]:
    """The codec of a vocabulary file and its table of known words, kept in each worker."""
    if path not in _CODECS:
        built = BpeCodec(path)
        _CODECS[path] = built, UnitEncoder(built.encode_units, folds_case(path))
    return _CODECS[path]


def _added(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name]
                        + [T.StructField(name, kind, True)])


def encode_column(df: DataFrame, tokenizer: str, text: str = "text",
                  output: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as an integer array.

    A null text has no tokens.  A column already named ``output`` is replaced.
    Each task works on Arrow batches, so memory follows the longest text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = codec(tokenizer)
        for batch in batches:
            found = list(encoder.encode(batch.column(text)))
            ids = np.concatenate([b.ids for b in found] or [np.zeros(0, np.uint32)])
            counts = np.concatenate([[0], *(np.diff(b.bounds) for b in found)])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()),
                                             pa.array(ids.astype(np.int32)))
            keep = [c for c in batch.schema.names if c != output]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), lists],
                                             names=[*keep, output])
    return df.mapInArrow(run, _added(df, output, T.ArrayType(T.IntegerType())))


def decode_column(df: DataFrame, tokenizer: str, ids: str = "token_ids",
                  output: str = "decoded") -> DataFrame:
    """Add the text of the tokens in ``ids``: their strings joined by single spaces.

    A null or empty list gives an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = codec(tokenizer)
        for batch in batches:
            texts = model.decode(batch.column(ids))
            keep = [c for c in batch.schema.names if c != output]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), texts],
                                             names=[*keep, output])
    return df.mapInArrow(run, _added(df, output, T.StringType()))


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = encode_column(documents.select("doc_id", "text"), tokenizer).drop("text")
    both = decode_column(coded, tokenizer)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
