"""Token ids, token files, packing and byte-pair encoding against the tokenizers library.

All texts are made up for the tests, odd characters included.
"""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe, frames, packing
from quarry.llm.tokens import shared_encoder, tokenizer_file

WORD, BYTE = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")


def odd_texts(n=1500):
    rnd = random.Random(5)
    letters = " \n\t 　abcdehiT'sE12.,!?<|>éßΣİ́中\U0001f600\x00\u0085"
    out = ["".join(rnd.choices(letters, k=rnd.randint(0, 60))) for _ in range(n)]
    return out + ["a" * 3000, "", None, "<|endoftext|>x <|ENDOFTEXT|>", "a  <|endoftext|>  b "]


def ids_of(encoder, texts):
    return [b.ids[x:y].tolist() for b in encoder.encode(pa.array(texts))
            for x, y in zip(b.bounds, b.bounds[1:])]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_ids_equal_the_library(path):
    texts = odd_texts()
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]
    assert ids_of(shared_encoder(path), texts) == expected
    if path == WORD:
        model, encoder = bpe.codec(path)
        assert ids_of(encoder, texts) == expected
        decoded = model.decode(pa.array(expected, pa.list_(pa.int32()))).to_pylist()
        library = Tokenizer.from_file(path)
        assert decoded == [library.decode(i, skip_special_tokens=False) for i in expected]


def documents(spark):
    rows = [(i, t) for i, t in enumerate(odd_texts(60))] + [(3, "again"), (None, "no id"),
                                                            (99, "the cat " * 3000)]
    return spark.createDataFrame(rows, "doc_id long, text string"), rows


def test_token_files_round_trip(spark, tmp_out):
    df, rows = documents(spark)
    library = Tokenizer.from_file(WORD)
    files = frames.write_token_files(df, WORD, tmp_out, end_id=1, partitions=3)
    got = sorted(tuple(r) for r in frames.read_token_files(files).select(
        "start", "n_tokens", "ids_crc32").collect())
    expected, start = [], 0
    for _, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_reader_finds_documents_and_damage():
    sink = pa.BufferOutputStream()
    writer = frames.TokenFileWriter(sink, frame_tokens=50)
    for i in (1, 2, 2, 2, 7):
        writer.add(i, np.arange(i * 10, dtype=np.uint32))
    writer.close()
    data = sink.getvalue().to_pybytes()
    reader = frames.TokenFileReader(pa.BufferReader(data))
    assert [len(x) for x in reader.documents(2)] == [20, 20, 20] and reader.documents(3) == []
    broken = frames.TokenFileReader(pa.BufferReader(data))
    broken.checks = broken.checks + 1
    with pytest.raises(ValueError):
        list(broken)


def test_packing_is_gapless_and_tight(spark):
    df, rows = documents(spark)
    pieces = packing.pack_documents(df, BYTE, capacity=64).collect()
    bins = defaultdict(list)
    for p in pieces:
        bins[p.sequence_id].append((p.offset, p.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    library = Tokenizer.from_file(BYTE)
    sizes = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids) + 1)
                    for i, t in rows)
    assert sum(p.length for p in pieces) == sum(n * k for (_, n), k in sizes.items())
    assert packing.pack_documents(df.limit(0), BYTE).count() == 0


def test_plan_equals_best_fit_one_by_one():
    rnd = random.Random(2)
    for _ in range(20):
        lengths = sorted((rnd.randint(1, 50) for _ in range(300)), reverse=True)
        rooms = []
        for n in lengths:
            fitting = [r for r in rooms if r >= n]
            if fitting:
                rooms.remove(min(fitting))
                rooms.append(min(fitting) - n)
            else:
                rooms.append(50 - n)
        assert packing.plan_packing(dict(Counter(lengths)), 50).sequences == len(rooms)
