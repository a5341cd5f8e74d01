"""BPE vocabularies in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import zip_longest
from pathlib import Path

import regex
from tokenizers import Tokenizer

from drawlake.llm.chunks import PUNCTUATION, SPACES

# Pre-tokenization patterns for the two supported tokenizer types: one keeps whitespace, the other drops it.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Expected normalizer and pre-tokenizer steps for each type, in order.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_BARE_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _BARE_WORDS},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def read_tokenizer(path: str) -> str:
    """Read and validate a tokenizer file. Relative paths resolve against `$TOKENIZER_DIR`, if set.

    Only the application reads the file; executors receive the returned JSON. Raises `ValueError` if the
    operators can't reproduce the tokenizer's output exactly.
    """
    tokenizer_json = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError(f"{path} is not a plain BPE model")
    if _steps(spec) not in (_BYTE_LEVEL_STEPS, _BARE_WORD_STEPS):
        raise ValueError(f"{path} normalizes or splits text in an unsupported way")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"{path} has an unsupported decoder")
    for token in spec["added_tokens"]:
        needs_context = any(
            map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        )
        if needs_context or set(token["content"]) & set(SPACES + PUNCTUATION):
            raise ValueError(
                f"{path} has an unsupported added token: {token['content']!r}"
            )
    return tokenizer_json


def _steps(spec: dict) -> list[dict]:
    stages = filter(None, (spec["normalizer"], spec["pre_tokenizer"]))
    steps = (
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    )
    return [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in steps
    ]


def byte_characters() -> list[str]:
    """Return the byte-to-Unicode table. Visible bytes map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


class Vocabulary:
    """A tokenizer's BPE merges as token IDs, with its normalization and pre-tokenization rules."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        token_ids = spec["model"]["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.byte_ids = [token_ids[character] for character in byte_characters()]
        self.last_byte_ids = [
            token_ids[character + word_suffix] for character in byte_characters()
        ]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.keeps_text = _steps(spec) == _BYTE_LEVEL_STEPS and not word_suffix

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ]
        known_ids = {*self.byte_ids, *self.last_byte_ids}
        for left, right, merged in self.merges:
            if left not in known_ids or right not in known_ids or merged in known_ids:
                raise ValueError(
                    "every merge must make a new token of two earlier ones"
                )
            known_ids.add(merged)

        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._ascii_words = regex.compile(
            (_BARE_WORDS if self._normalizer else _BYTE_LEVEL_WORDS).encode()
        )

    def sections(self, text: str) -> Iterator[tuple[str, str]]:
        """Split text into (plain text, following special token) pairs. The last pair's token is empty."""
        parts = self._specials.split(text)
        return zip_longest(parts[::2], parts[1::2], fillvalue="")

    def words(self, text: str) -> list[bytes]:
        """Normalize plain text and split it into words. Non-ASCII text uses the Unicode tables of `tokenizers`."""
        if text.isascii():
            return self._ascii_words.findall(
                (text.lower() if self._normalizer else text).encode()
            )
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return [
            text[start:stop].encode()
            for _, (start, stop) in self._pre_tokenizer.pre_tokenize_str(text)
        ]
