"""Encode text as token ids using a Hugging Face `tokenizers` file."""

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The regex that the byte-level pre-tokenizer uses to split text.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TokenEncoder:
    """Encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Plain byte-level vocabularies use `tiktoken`, which produces the same ids several times faster. Falls back to
    `tokenizers` for other vocabularies, text containing an added token, and text that `tiktoken` fails to encode.
    """

    def __init__(self, tokenizer_json: str):
        self.definition = tokenizer_json
        self._tokenizer = None
        spec = json.loads(tokenizer_json)
        self.added_tokens = [token["content"] for token in spec["added_tokens"]]
        ranks = _extract_byte_ranks(spec)
        self.fast = ranks and tiktoken.Encoding(
            "ids",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def __call__(self, text: str) -> np.ndarray:
        if self.fast and not any(token in text for token in self.added_tokens):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _extract_byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if the model is not plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    ) != ("BPE", "ByteLevel", True):
        return None
    if (
        spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(unsupported_options)
    ):
        return None
    non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, 0x100)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not all(
        chr(code_point) in model["vocab"] for code_point in byte_decoder
    ):
        return None
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
