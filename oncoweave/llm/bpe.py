"""BPE encoding and decoding of documents using the vocabulary in a ``tokenizer.json`` file.

Both run in a single pass with no shuffle. Text is pre-tokenized into words as configured in the
file, and :mod:`~oncoweave.llm.prefix_encoder` encodes each word to token ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoweave.llm.batches import (
    to_list_array,
    concat_adjacent_lists,
    map_column,
    lengths_to_offsets,
)
from oncoweave.llm.corpus import sanitized_text
from oncoweave.llm.prefix_encoder import PrefixEncoder
from oncoweave.llm.word_cutter import (
    UNICODE_TO_BYTE,
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    decode_byte_level,
)

DEFAULT_FILE = "word_bpe_49k.json"
# Size limit for each worker's cache of encoded words.
MEMO_BYTES = 16 << 20
ID_LIST_TYPE = pa.list_(pa.int32())


class Tokenizer:
    """A vectorized byte-level BPE tokenizer with optional end-of-word suffixes.

    Output matches the ``tokenizers`` library with special token insertion, truncation and padding
    disabled. Configs that require unsupported features are rejected.
    """

    def __init__(self, spec: dict):
        _check_supported(spec)
        model = spec["model"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        ids = model["vocab"] | special_tokens
        vocab_size = max(ids.values()) + 1
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self._encoder = PrefixEncoder(
            np.array(merges, np.int64).reshape(-1, 3), vocab_size
        )

        alphabet = [
            chr(codepoint)
            for codepoint in sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)
        ]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner_symbol = np.array([ids[char] for char in alphabet])
        self._final_symbol = np.array([ids[char + word_suffix] for char in alphabet])

        self._cutter = PreTokenizer(spec)
        reserved = {b"": []} | {
            SPECIAL_TOKEN_MARKER + token.encode(): [ids[token]]
            for token in special_tokens
        }
        self._fixed = pa.array(reserved)
        self._fixed_ids = pa.array(reserved.values(), ID_LIST_TYPE)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], ID_LIST_TYPE)

        self._decodes_bytes = spec["decoder"] is not None
        id_to_bytes = {
            token_id: self._spelling(token) for token, token_id in ids.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(vocab_size + 1)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Words are cached when whitespace is only a delimiter."""
        if not self._cutter.drops_space:
            return self._encode_afresh(texts)
        chunks = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = chunks.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return concat_adjacent_lists(ids, chunks.value_lengths().to_numpy())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            valid = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            lengths = np.diff(lengths_to_offsets(valid)[lengths_to_offsets(lengths)])
        if not self._decodes_bytes:
            return pc.binary_join(to_list_array(tokens, lengths), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(tokens, lengths), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        indices = pc.index_in(chunks, self._known).fill_null(-1).to_numpy().copy()
        cache_misses = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self._known_ids, self._encode_afresh(cache_misses)])
        if self._known.nbytes + cache_misses.nbytes + ids.nbytes <= MEMO_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(indices)

    def _encode_afresh(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = self._cutter.cut(texts)
        n_reserved = len(self._fixed)
        dict_encoded = pa.concat_arrays(
            [self._fixed, pre_tokens.flatten()]
        ).dictionary_encode()
        words = dict_encoded.dictionary[n_reserved:]
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        joined = pc.binary_join(to_list_array(words, [len(words)]), b"")[0].as_py()
        word_bytes = np.frombuffer(joined, np.uint8)
        word_ends = np.cumsum(lengths) - 1
        symbols = self._inner_symbol[word_bytes]
        symbols[word_ends] = self._final_symbol[word_bytes[word_ends]]
        ids = pa.concat_arrays(
            [self._fixed_ids, to_list_array(*self._encoder.encode(symbols, lengths))]
        )
        return concat_adjacent_lists(
            ids.take(dict_encoded.indices[n_reserved:]),
            pre_tokens.value_lengths().to_numpy(),
        )

    def _spelling(self, name: str) -> bytes:
        in_alphabet = all(ord(char) in UNICODE_TO_BYTE for char in name)
        return (
            decode_byte_level(name)
            if self._decodes_bytes and in_alphabet
            else name.encode()
        )


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Read a ``tokenizer.json``; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return _parse_tokenizer(file.read_bytes())


def encode(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns plus ``token_ids``.

    Duplicate rows are preserved, and null or empty text yields no ids. Texts and words are never
    truncated. Special tokens in the text are encoded as their ids. The size of the broadcast
    tokenizer is bounded by its vocabulary.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    output_ddl = "token_ids array<int>"
    return map_column(
        docs,
        sanitized_text(),
        lambda texts: [tokenizer_bc.value.encode(texts)],
        output_ddl,
        keep,
    )


def decode(
    rows: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` and return the ``keep`` columns plus ``decoded``.

    Special tokens are included, and a null list decodes to an empty string. If the tokenizer
    config has no decoder, tokens are joined with spaces.
    """
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(tokenizer)
    input_col = F.col("token_ids")
    return map_column(
        rows,
        input_col,
        lambda ids: [tokenizer_bc.value.decode(ids)],
        "decoded string",
        keep,
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to inspect the tokenizer's round trip."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)]

    return map_column(
        docs, sanitized_text(), round_trip, "token_ids array<int>, decoded string", keep
    )


@lru_cache(maxsize=2)
def _parse_tokenizer(content: bytes) -> Tokenizer:
    return Tokenizer(json.loads(content))


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in spec["added_tokens"])
    ]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        unsupported.append("an alphabet other than bytes")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(f"Tokenizers with {', '.join(unsupported)} are not supported")
