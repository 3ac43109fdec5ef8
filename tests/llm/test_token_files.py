"""Token files against encoding each whole text, and an exact round trip."""

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from armazem.llm import token_files as T

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "SMALL_BYTES", 5_000)
    monkeypatch.setattr(T, "SLICE_BYTES", 2_000)
    texts = [None, "", " \n\t ", "It's 'S isn't", "a.b,c ., d..", "İ. ÀÉ. é́\ne", "x\x85y\x1cz w", "<|endoftext|>a", "word. Word, WORD " * 900, "😀 a😀b.", "a\x00b \x00 c"]
    rows = [(100 - i, text, "clash") for i, text in enumerate(texts * 3)] + [(None, "no id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    folder = str(tmp_path / "tokens")
    T.write_tokens(docs, FILE, 2, folder)
    assert len([f for f in os.listdir(folder) if f.endswith(".orc")]) > 1
    plain = Tokenizer.from_file(FILE)
    plain.encode_special_tokens = True
    want, start = [], 0
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    tokens = T.read_tokens(spark, folder)
    assert sorted(map(tuple, T.ids_checksum(tokens).collect()), key=lambda r: r[1]) == want


def test_a_slice_of_an_array_is_read_from_its_start():
    with open(FILE, encoding="utf-8") as f:
        encoder = T.Encoder(f.read(), 2)
    texts = pa.array(["Some words.", "MORE words, é", "", "last"])
    for start in range(4):
        ids, bounds = encoder.encode(texts.slice(start))
        fresh, same = encoder.encode(pa.array(texts.to_pylist()[start:]))
        assert ids.tolist() == fresh.tolist() and bounds.tolist() == same.tolist()


def test_no_documents(spark, tmp_path):
    T.write_tokens(spark.createDataFrame([], "doc_id long, text string"), FILE, 2, str(tmp_path / "none"))
    assert T.read_tokens(spark, str(tmp_path / "none")).count() == 0
