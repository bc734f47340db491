"""Pre-tokenizes text for byte-pair encoding (BPE) according to a ``tokenizer.json`` config."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Default split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_PATTERN = re.compile(
    r"[^\x00-\N{LATIN SMALL LETTER H WITH CARON}\N{HYPHEN}-\N{HYPHENATION POINT}]"
)


class PreTokenizer:
    """Extracts added tokens, then normalises and splits the text between them."""

    def __init__(self, config: dict) -> None:
        """``config`` holds the ``added_tokens``, ``normalizer`` and ``pre_tokenizer`` of ``tokenizer.json``."""
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                "Only added tokens that match the raw text exactly are supported."
            )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizers = list(
            map(_build_normalizer, _flatten_steps(config["normalizer"], "normalizers"))
        )
        self._word = regex.compile(
            _get_pre_tokenizer_pattern(
                _flatten_steps(config["pre_tokenizer"], "pretokenizers")
            )
        )
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_model))

    def split(self, text: str) -> tuple[list[str], list[int]]:
        """Return the words of ``text`` and the indices of those that are added tokens."""
        words, added_indices = [], []
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                added_indices.append(len(words))
                words.append(part)
            else:
                words += self._words(part)
        return words, added_indices

    def _words(self, text: str) -> list[str]:
        if _NON_LATIN_PATTERN.search(text) and any(
            map(_is_unicode_version_dependent, set(text))
        ):
            # Libraries support different Unicode versions, so fall back to ``tokenizers`` for newer characters.
            text = (
                self._library.normalizer.normalize_str(text)
                if self._normalizers
                else text
            )
            return [
                text[start:end]
                for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                    text
                )
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text)


def _is_unicode_version_dependent(character: str) -> bool:
    """Return whether the character may be handled differently across Unicode versions.

    Pictographs are exempt because they are split the same way as unassigned characters.
    """
    return (
        unicodedata.ucd_3_2_0.category(character) == "Cn"
        and unicodedata.category(character) != "So"
    )


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return (
        []
        if step is None
        else step[sequence_key] if step["type"] == "Sequence" else [step]
    )


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # ``tokenizers`` lowercases each character independently, so sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
