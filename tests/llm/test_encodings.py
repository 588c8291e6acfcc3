import base64
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from mixcast.llm import byte_bpe, token_counts

CHARACTERS = "aab bccAZΣσς'sS tdé  \n\t\x0b\x1c\x85\xa0​ 中文字🙂☃0123½٣İıßΩǺ're'll--!!\x00<>|"


@pytest.fixture(scope="module")
def texts():
    """Random texts of letters, signs and spaces that encoders treat differently, and long and special ones."""
    rng = random.Random(3)
    made = ["".join(rng.choices(CHARACTERS, k=rng.randrange(60))) for _ in range(1500)]
    return {**dict(enumerate(made)), 5001: None, 5002: "", 5003: "a" * 20_000, 5004: "<|endoftext|>hello<|startoftext|> x", 5005: "the and " * 5000}


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()], "doc_id long, text string, n_tokens int, ids int").repartition(4)


def test_token_counts_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.token_counts(_docs(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), text[:80]


def test_token_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decoded(byte_bpe.encoded(_docs(spark, texts), path), path).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode(), text[:80]


def test_perfect_hash_has_no_empty_slot():
    ranks = {f"t{i}".encode(): i for i in range(5000)}
    table = byte_bpe.PerfectHash(ranks)
    assert None not in table.tokens and all(table.get(t) == r for t, r in ranks.items())
    assert table.get(b"other") is None
