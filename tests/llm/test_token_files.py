"""Token id files: exact round trips, and ids equal to the tokenizer's own."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import token_files
from ledgerlens.llm.token_files import TokenFile, TokenFileWriter, WordEncoder, describe_token_files, from_planes, to_planes, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("bits", [False, True])
def test_planes_and_files(tmp_path, monkeypatch, bits):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 1000)
    rng = np.random.default_rng(1)
    for top in (1, 200, 70_000, 2**32):
        ids = rng.integers(0, top, 777, dtype=np.uint64).astype(np.uint32)
        assert (from_planes(to_planes(ids, bits), 777, bits) == ids).all()
    documents = [(i, rng.integers(0, 50_000, n).astype(np.uint32)) for i, n in enumerate([0, 5, 2500, 1000, 0, 999, 1])]
    path = str(tmp_path / "a.ids")
    writer = TokenFileWriter(pa.OSFile(path, "wb"), bits)
    for doc_id, ids in documents:
        writer.add(doc_id, ids)
    assert writer.close() == 4505
    file = TokenFile(path)
    assert all(a == b[0] and (b[2] == ids).all() for (a, ids), b in zip(documents, file.documents(), strict=True))
    assert (file.ids(2400, 2700) == np.concatenate([ids for _, ids in documents])[2400:2700]).all()
    with open(path, "r+b") as broken:
        broken.truncate(50)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(path)


def test_ids_equal_the_tokenizers(tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "REMEMBERED", 5)
    texts = ["It's 12 o'clock, isn't it?", "  É́cole x\x85y <|endoftext|> end", "", "a" * 3000, "e\ńa ΣΑΣ İi", "don't   don't\tDON'T", "汉字 and emoji \U0001f600!!"]
    plain = Tokenizer.from_str(tokenizer)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    encoder = WordEncoder(tokenizer)
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(pa.array([*texts, None]))] == [*expected, []]


def test_odd_rows(spark, odd_documents, no_documents, out_dir, tokenizer):
    got = sorted(describe_token_files(write_token_files(odd_documents, out_dir, tokenizer)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:], strict=False)) and got[0].start == 0
    end_only = zlib.crc32(np.array([2], dtype="<u4").tobytes())
    assert [r.ids_crc32 == end_only for r in got] == [r.doc_id in (3, 4, 5) for r in got]
    assert describe_token_files(write_token_files(no_documents, out_dir, tokenizer)).count() == 0
