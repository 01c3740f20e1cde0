"""Token counts against the public tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from votelens.llm import token_counts


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def made_up_texts():
    rng = random.Random(8)
    letters = "aeinst  éüñ'’.,\n\t\x1c\x85　 漢字🙂0123ABz"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 200))) for _ in range(300)]
    texts += [" ".join(rng.choice(["the", "tion,", "<|endoftext|>", "", "\n", "it's"]) for _ in range(40)) for _ in range(100)]
    return texts + ["", " ", "  \n x", "a" * 20_000, "<|endoftext|>", "a  <|endoftext|> b<|endoftext|>", "<|endoftext|", "we'll " * 3000]


@pytest.mark.parametrize("share", [1e-6, 1e-3, 2.0])
def test_equals_tokenizer_library(spark, tokenizer_json, monkeypatch, share):
    """Whichever pre-tokens count as common: all, some or none."""
    monkeypatch.setattr(token_counts, "COMMON_SHARE", share)
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x"), (3, texts[3], "x"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    library = Tokenizer.from_str(tokenizer_json)
    expected = sorted((-1 if i is None else i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                      for i, t, _ in rows)
    got = token_counts.count_tokens(docs, tokenizer_json).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected


def test_empty_table_and_other_tokenizers(spark, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, tokenizer_json).collect() == []
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            token_counts.PreTokens(file.read())
