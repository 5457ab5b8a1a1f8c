"""Pre-tokenize texts into words for BPE encoding, as configured by a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import re
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

# Byte-level vocabularies map printable bytes to themselves and all others to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    zip(count(256), _UNPRINTABLE)
)

# Special tokens are emitted as words prefixed with this byte, which never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"
WORD_LIST_TYPE = pa.list_(pa.binary())

# Printable Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul that are unchanged by NFC and
# have the same category and lowercase form in all Unicode versions. Arrow can pre-tokenize these
# without the tokenizers library.
STABLE_CHAR_RANGES = "!-~¡-įı-ɏΑ-ΡΣ-Ωα-ωЀ-ҁ‐-‧ぁ-ゖァ-ヺ一-龥가-힣"
NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZER_STEPS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class PreTokenizer:
    """The special tokens, normalizer and pre-tokenizer of a tokenizer config, without its model.

    ``drops_space`` is true if the config lowercases text and uses whitespace only as a delimiter.
    Texts can then be split on whitespace first, and most chunks take the vectorized fast path.
    """

    def __init__(self, config: dict):
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens[::-1])) or '(?!)'})"
        )
        self.drops_space = (
            (config["normalizer"] or {}).get("normalizers") == NORMALIZER_STEPS
            and config["pre_tokenizer"].get("pretokenizers") == PRE_TOKENIZER_STEPS
            and not any(map(str.isspace, "".join(special_tokens)))
        )
        self._unsettled = "|".join(
            [f"[^{STABLE_CHAR_RANGES}]", *map(re.escape, special_tokens)]
        )

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words, as bytes. The result may include empty words."""
        if not self.drops_space:
            return self._cut_each(texts)
        fallback = pc.match_substring_regex(texts, self._unsettled).to_numpy(
            zero_copy_only=False
        )
        lowercased = pc.utf8_lower(texts.filter(~fallback))
        delimited = pc.replace_substring_regex(lowercased, WORD_PATTERN, r"\0 ")
        fast_words = pc.ascii_split_whitespace(delimited).cast(WORD_LIST_TYPE)
        order = (
            np.where(
                fallback, len(fast_words) + np.cumsum(fallback), np.cumsum(~fallback)
            )
            - 1
        )
        return pa.concat_arrays(
            [fast_words, self._cut_each(texts.filter(fallback))]
        ).take(order)

    def _cut_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._cut_one(text) for text in texts.to_pylist()], WORD_LIST_TYPE
        )

    def _cut_one(self, text: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
                words += [decode_byte_level(word) for word, _ in pre_tokens]
        return words


def decode_byte_level(word: str) -> bytes:
    """Decode a word from the byte-level alphabet to raw bytes."""
    return word.translate(UNICODE_TO_BYTE).encode("latin-1")
