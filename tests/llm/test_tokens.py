"""Encoding, decoding and counting agree with the tokenizers library on odd and ordinary texts."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atelier.llm import bpe, token_counts

# Made up for the test: strings that imitate special tokens, odd white space, rare scripts and long runs.
TEXTS = [
    None, "", " ", "Hello  WORLD's\n don't", "x<|endoftext|>y <|ENDOFTEXT|> <|endoftext|>", "ΑΣ ΑΣΑ İx ǅ ﬁ ẞ", "a1²½ 12345 ⅧⅨ ٣٤",
    "a\x00b \x1c\x1d a\x1fb \x85 \xa0x", "日本語 é ​😀👍", "   \n  \n\n x   ", "'S 're'REx ''", "a" * 3000, "ab " * 3000, "lllllll aaaaaaaaa",
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding_match_the_library(rows):
    library, definition = Tokenizer.from_file(_path("word_bpe_49k.json")), bpe.read_definition(_path("word_bpe_49k.json"))
    ids = rows.select("id", bpe.encode(F.col("text"), definition).alias("ids"))
    both = rows.select("id", bpe.round_trip(F.col("text"), definition).alias("r")).select("id", "r.*")
    for i, found, text in ids.select("id", "ids", bpe.decode(F.col("ids"), definition)).union(both).collect():
        expected = library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert found == expected, TEXTS[i]
        assert text == library.decode(expected, skip_special_tokens=False)


def test_counts_match_the_library(rows):
    library, definition = Tokenizer.from_file(_path("byte_bpe_50k.json")), bpe.read_definition(_path("byte_bpe_50k.json"))
    for i, found in rows.select("id", token_counts.token_count(F.col("text"), definition)).collect():
        assert found == len(library.encode(TEXTS[i] or "", add_special_tokens=False).ids), TEXTS[i]


@pytest.mark.parametrize("chunk", [3, 10, 64])
def test_chunked_counts_equal_whole_counts(monkeypatch, chunk):
    counter = token_counts.CountingTransducer(bpe.read_definition(_path("byte_bpe_50k.json")))
    whole = [counter.count(t or "") for t in TEXTS]
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    assert [counter.count(t or "") for t in TEXTS] == whole


def test_forgetting_words_and_states_changes_no_result(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 2)
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 2)
    monkeypatch.setattr(token_counts, "REMEMBERED_STATES", 3)
    text = "one two three two one thereafter"
    encoder = bpe.BytePairVocabulary(bpe.read_definition(_path("word_bpe_49k.json")))
    assert encoder.encode(text).tolist() == Tokenizer.from_file(_path("word_bpe_49k.json")).encode(text).ids
    counter = token_counts.CountingTransducer(bpe.read_definition(_path("byte_bpe_50k.json")))
    assert counter.count(text) == len(Tokenizer.from_file(_path("byte_bpe_50k.json")).encode(text).ids)


def test_empty_table(rows):
    definition = bpe.read_definition(_path("word_bpe_49k.json"))
    assert rows.limit(0).select(bpe.decode(bpe.encode(F.col("text"), definition), definition)).count() == 0
