"""Ids of the word-wise encoder against those of the library for whole texts."""

import random

import pyarrow as pa
import pytest

from minutebars.llm.tokens import Encoder, tokenizer_file


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_equals_encoding_whole_texts(name):
    from tokenizers import Tokenizer

    whole, apart = Tokenizer.from_file(tokenizer_file(name)), Encoder(tokenizer_file(name))
    rng = random.Random(1)
    parts = [" ", " ", " ", "\n", ".", ",", "the", "Über", "it's", "don't", "12", "3.5", "é", "é", "́", "日本", "œuf", "Σας",
             "\t", " ", " ", "\x1c", "\x01", "<|endoftext|>", "$$$", "_", "😀", "İ", "ß", "  ", "\r\n", "x"]
    for weight in (1, 60):
        texts = [""] + ["".join(rng.choices(parts, [weight] * 12 + [1] * (len(parts) - 12), k=rng.randrange(30)))
                        for _ in range(4000)]
        assert [x.tolist() for x in apart.encode(pa.array(texts))] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
