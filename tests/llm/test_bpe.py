"""Test BPE encoding and decoding against the tokenizers library and naive pairwise merging."""

import json
import os
import random
import re
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from oncoweave.llm import bpe
from oncoweave.llm.prefix_encoder import SHORT_WORD_LENGTH, PrefixEncoder
from oncoweave.llm.queries import bpe_digests
from oncoweave.llm.word_cutter import STABLE_CHAR_RANGES
from tests.comparison import assert_rows
from tests.llm.corpora import documents, random_text, with_conflicting_columns

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    "",
    " \t\n ",
    "It's 2024, they'll SAY: ''sure'' ...'s don't",
    "İstanbul ΟΔΟΣ e\u0301 \u212b ﬁ ß",
    "no\u00a0break\u2003wide\x85next\x1cseparator\x00nul",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|> <|endoftext </w>",
    "漢字かな交じり文" * 30 + " 👩\u200d👩\u200d👧 한국어",
    "a" * 5001 + " " + "ab" * 3000 + " " + "!?" * 500,
]


def load_tokenizer_pair(filename: str) -> tuple[bpe.Tokenizer, tokenizers.Tokenizer]:
    path = str(Path(os.environ["TOKENIZER_DIR"], filename))
    return bpe.load_tokenizer(path), tokenizers.Tokenizer.from_file(path)


def encode_with_reference(
    reference: tokenizers.Tokenizer, texts: list[str]
) -> list[list[int]]:
    return [reference.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def pair(request):
    return load_tokenizer_pair(request.param)


def assert_matches_reference(tokenizer_pair, texts: list[str]) -> None:
    tokenizer, reference = tokenizer_pair
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = encode_with_reference(reference, texts)
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(row, False) for row in expected
    ]


def naive_bpe_merge(
    symbols: list[int], merges: dict[tuple[int, int], int]
) -> list[int]:
    while candidates := [
        (merges[p], i) for i, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        token, i = min(candidates)
        symbols = [*symbols[:i], token, *symbols[i + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(25))
def test_prefix_encoder_matches_naive_bpe_for_random_merges(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 30:
        merged_id = 3 + len(merges)
        merges.setdefault(
            (int(merged_id * rng.random() ** 2), int(merged_id * rng.random() ** 2)),
            merged_id,
        )
    encoder = PrefixEncoder(
        np.array([(*parts, merged_id) for parts, merged_id in merges.items()]), 33
    )
    words = [
        rng.choices([0, 0, 1, 2], k=rng.randint(1, 2 * SHORT_WORD_LENGTH))
        for _ in range(60)
    ]
    ids, counts = encoder.encode(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    encoded = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert encoded == [naive_bpe_merge(word, merges) for word in words]


def test_edge_case_texts_match_reference(pair):
    assert_matches_reference(pair, EDGE_CASE_TEXTS)
    assert_matches_reference(pair, [""])


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("ab' sd1.Σé\n"), min_size=1, max_size=8))
def test_arbitrary_texts_match_reference(pair, texts):
    assert_matches_reference(pair, texts)


def test_vectorized_pretokenization_matches_reference_for_all_stable_chars():
    stable_chars = re.findall(
        f"[{STABLE_CHAR_RANGES}]", "".join(map(chr, range(0xD800)))
    )
    assert_matches_reference(
        load_tokenizer_pair(WORD_LEVEL),
        [f"a{char}.{char}{char}1" for char in stable_chars],
    )


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_BYTES", 0)
    assert_matches_reference(
        load_tokenizer_pair(WORD_LEVEL),
        [random_text(random.Random(seed), 200) for seed in range(5)],
    )


def test_rejects_unsupported_tokenizer_specs():
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], WORD_LEVEL).read_bytes())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Tokenizer(spec)
    with pytest.raises(ValueError, match="after those of its parts"):
        PrefixEncoder(np.array([(2, 0, 3), (0, 1, 2)]), 4)


def test_byte_level_round_trip_preserves_text(spark):
    tokenizer, _ = load_tokenizer_pair(BYTE_LEVEL)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, None),
        (51, "twice"),
        (51, "twice"),
    ]
    rows.append((52, random_text(random.Random(0), 200_000)))
    encoded_df = bpe.encode(with_conflicting_columns(documents(spark, rows)), tokenizer)
    assert_rows(
        bpe.decode(encoded_df, tokenizer),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    tokenizer, _ = load_tokenizer_pair(BYTE_LEVEL)
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert (
        bpe.encode_and_decode(docs_df, tokenizer).first().decoded
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [320, None, -1, 10**8, 49407])]
    ids_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    expected = [(1, ""), (2, ""), (3, "a</w> <|endoftext|>")]
    assert_rows(bpe.decode(ids_df, bpe.load_tokenizer()), expected)


def test_passthrough_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, [(1, "a")]))
    encoded_df = bpe.encode(docs_df, bpe.load_tokenizer(), keep=["a.b", "token_ids"])
    assert (encoded_df.columns, encoded_df.collect()) == (
        ["a.b", "token_ids"],
        [("a.b", [320])],
    )
    assert (
        bpe.encode_and_decode(documents(spark, []), bpe.load_tokenizer()).collect()
        == []
    )


def test_sample_corpus_digests_match_reference(spark, samples):
    _, reference = load_tokenizer_pair(WORD_LEVEL)
    table = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        for doc_id, ids in zip(
            table["doc_id"], encode_with_reference(reference, table["text"])
        )
        for texts in [(" ".join(map(str, ids)), reference.decode(ids, False))]
    ]
    assert_rows(bpe_digests(spark, str(samples / "sf0.001")), expected)
