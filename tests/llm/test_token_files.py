"""Token files and packed sequences against the library's own ids."""

import random
import zlib

import numpy as np
import pytest

from minutebars.llm.packing import Packer, pack_documents
from minutebars.llm.token_files import pack, read_token_files, unpack, write_token_files
from minutebars.llm.tokens import tokenizer_file


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("top", [1, 2, 49408, 2**32])
def test_file_round_trip(size, top):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, top, size, dtype=np.uint64).astype(np.uint32)
    ids[rng.random(size) < 0.05] = top - 1
    owners = [(-5, size // 3), (2**40, size - size // 3)]
    found, listed = unpack(pack(ids, *map(list, zip(*owners, (None, 0)))))
    assert found.tolist() == ids.tolist()
    assert listed.tolist() == [(*owner, 1) for owner in owners] + [(0, 0, 0)]


def texts():
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["the", "Word,", "é.", "x\n"], k=rng.choice([1, 20, 900])))) for i in range(60)]
    rng.shuffle(rows)
    return rows + [(100, None), (-7, ""), (101, "the " * 9000), (102, "same"), (102, "same"), (None, "Word, the")]


def whole_ids(name, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in sorted(rows, key=lambda x: (x[0] is None, x[0]))]


def test_files_hold_all_ids_in_order(make):
    folder, files = write_token_files(make(texts()), tokenizer_file("word_bpe_49k.json"))
    found = sorted(read_token_files(folder, files).collect(), key=lambda r: r.start)
    expected = whole_ids("word_bpe_49k.json", texts())
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected
    assert [r.start for r in found] == [0, *np.cumsum([len(x) for _, x in expected])[:-1].tolist()]
    folder, files = write_token_files(make([]), tokenizer_file("word_bpe_49k.json"))
    assert read_token_files(folder, files).count() == 0


def test_every_id_is_packed_once(make):
    rows = [r for r in texts() if r[0] != 102]
    found = pack_documents(make(rows).repartition(3), tokenizer_file("byte_bpe_50k.json"), 256).collect()
    ids = dict(whole_ids("byte_bpe_50k.json", rows))
    for doc_id, expected in ids.items():
        at = 0
        for r in sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(expected)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(expected[r.start:at], "<u4").tobytes())
        assert at == len(expected)
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) == 256
    assert sum(n < 256 for n in sequences.values()) <= 3
    assert pack_documents(make([]), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_packer_prefers_the_tightest_place():
    packer = Packer(10, 2)
    assert list(packer.add("aaaaaa")) == [] and list(packer.add("bbbbbbb")) == []
    assert list(packer.add("ccc")) == [["bbbbbbb", "ccc"]]
    assert list(packer.add("ddddddddd")) == [] and list(packer.add("eee")) == []
    assert list(packer.add("ff")) == [["aaaaaa", "eee", "f"], ["ddddddddd", "f"]]
    assert list(packer.add("gg")) == [] and list(packer.close()) == [["gg"]]
