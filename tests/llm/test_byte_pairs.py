"""Encoding against the public tokenizer library, and exact round trips."""

import os
import random

import pytest
import tiktoken

from votelens.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_up_texts():
    rng = random.Random(5)
    letters = "aeinst  éüñ'’.,\n\t\x1c\x85 漢字🙂مرحبا0123456789ABz"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 300))) for _ in range(400)]
    texts += ["".join(rng.choice("abcdest") for _ in range(n)) for n in (64, 65, 129, 1000, 5000)]
    texts += ["".join(rng.choice("the ing tion er on".split()) for _ in range(n)) for n in (30, 300, 3000)]
    return texts + ["", " ", "   \n\n  x", "a" * 20_000, "ab" * 3_000, "=" * 3_001, "it's we'll I'D", "漢" * 2_000]


def test_equals_tokenizer_library(spark, ranks_file):
    ranks = byte_pairs.read_ranks(ranks_file)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(-1, None, "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks_file), ranks_file).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id] if r.doc_id >= 0 else ""
        ids = library.encode_ordinary(text)
        assert bytes(r.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids), text[:80]
        assert (r.n_tokens, bytes(r.decoded)) == (len(ids), text.encode())


def test_empty_table(spark, ranks_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks_file), ranks_file).collect() == []
