"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

The distinct words in a few megabytes of text are stored in one flat array of symbols. Each iteration merges the
lowest-ranked pair of every word in one vectorized step and removes words with no mergeable pairs left. Ranks are
looked up by binary search over the sorted pairs and recomputed only next to a merge. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from txnrisk.llm.arrays import (
    flatten_list_array,
    gather_sequences,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_starts,
    to_list_array,
)
from txnrisk.llm.bpe_words import PreTokenizer
from txnrisk.llm.frames import map_arrow_slices

_NO_MERGE = np.iinfo(np.int32).max
# Larger slices contain more duplicate words, and each distinct word is merged only once per slice.
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: ``pairs`` holds sorted keys packing two ids, ``ranks`` their ranks, ``merged`` the new id by rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> MergeTable:
        """Build a table from (left, right, merged) ids in rank order."""
        rank_by_id = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            rank_by_id.get(token_id, -1) >= rank
            for rank, merge in enumerate(merges)
            for token_id in merge[:2]
        ):
            raise ValueError(
                "Every merge must come after the merges that make its parts."
            )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        # Append a sentinel larger than every key, so binary search always returns an in-bounds index.
        pairs = np.append(keys[order], np.iinfo(np.int64).max)
        ranks = np.append(order, _NO_MERGE)
        return cls(pairs, ranks.astype(np.int32), merged.astype(np.int32))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word until none remain. Input and output are flat arrays with offsets."""
        symbols = symbols.copy()
        word_ids = offsets_to_parent_indices(offsets).astype(np.int32)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished = [(word_ids[:0], symbols[:0])]
        while len(symbols):
            starts = run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((word_ids[~is_active], symbols[~is_active]))

            positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[positions], is_active[positions + 1] = (
                self.merged[ranks[positions]],
                False,
            )
            ranks[positions] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([positions, positions[positions > 0] - 1])
            ranks[stale_positions] = self._ranks_at(stale_positions, symbols, word_ids)
        word_ids, symbols = map(np.concatenate, zip(*finished))
        return symbols[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            np.bincount(word_ids, minlength=len(offsets) - 1)
        )

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``_NO_MERGE`` if it has none."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        table_indices = np.searchsorted(self.pairs, keys)
        is_mergeable = (
            (self.pairs[table_indices] == keys)
            & (word_ids[positions] == word_ids[next_positions])
            & (positions < next_positions)
        )
        return np.where(is_mergeable, self.ranks[table_indices], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, where pairs start at consecutive positions as in "aaaa"."""
    run_ids = positions - np.arange(len(positions))
    starts = run_starts(run_ids)
    return positions[
        (
            positions
            - np.repeat(positions[starts], np.diff(starts, append=len(positions)))
        )
        % 2
        == 0
    ]


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder whose output matches the tokenizers library, without adding or skipping special tokens.

    ``byte_ids`` maps each byte to its token id: the first row within a word, the second at the end of a word.
    ``spellings`` holds the bytes that each id decodes to, and ``separator`` is inserted between decoded tokens.
    """

    layout: dict
    byte_ids: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str | Path) -> BytePairCodec:
        """Load a byte-level BPE tokenizer from a file on the driver. Unsupported settings raise ``ValueError``."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        if (
            model["type"] != "BPE"
            or unsupported_options
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(
                f"Unsupported tokenizer: model {model['type']} with {unsupported_options}, decoder {decoder}"
            )
        pre_tokenizer_config = {
            name: spec[name] for name in ("added_tokens", "normalizer", "pre_tokenizer")
        }
        PreTokenizer(pre_tokenizer_config)

        vocab, alphabet = model["vocab"], _byte_alphabet()
        byte_ids = [
            [vocab[char + suffix] for char in alphabet]
            for suffix in ("", model.get("end_of_word_suffix") or "")
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = MergeTable.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        codepoint_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                token.translate(codepoint_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode()
            for token in pre_tokenizer_config["added_tokens"]
        }
        token_bytes = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        return cls(
            pre_tokenizer_config,
            np.array(byte_ids, np.int32),
            merges,
            token_bytes,
            b"" if decoder else b" ",
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document's full text, returning ``doc_id`` and ``ids``. Null or empty text yields no ids."""
        return self._encoded(docs, lambda ids: [ids], "ids array<int>")

    def decode(self, docs: DataFrame) -> DataFrame:
        """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null and unknown ids are skipped."""

        def decode_batch(batch: pa.RecordBatch) -> list:
            return [batch["doc_id"], self.decode_array(batch["ids"])]

        input_df = docs.select(
            col("doc_id").cast("long"), array_compact("ids").alias("ids")
        )
        return map_arrow_slices(input_df, decode_batch, "doc_id long, text string")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like ``encode``, but also decode the ids into a ``decoded`` column in the same pass."""
        return self._encoded(
            docs,
            lambda ids: [ids, self.decode_array(ids)],
            "ids array<int>, decoded string",
        )

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        pre_tokenizer, words, added_positions, word_counts = (
            PreTokenizer(self.layout),
            [],
            [],
            [],
        )
        for text in texts.fill_null("").to_pylist():
            doc_words, doc_added_positions = pre_tokenizer.split(text)
            added_positions += (
                len(words) + position for position in doc_added_positions
            )
            words += doc_words
            word_counts.append(len(doc_words))
        encoded = pa.array(words, pa.string()).dictionary_encode()
        ids, offsets = self.merges.apply(*self._symbols(encoded.dictionary))

        # Append each added token to the distinct words as a single-id word.
        added_ids = {
            token["content"]: token["id"] for token in self.layout["added_tokens"]
        }
        word_indices = encoded.indices.to_numpy().copy()
        word_indices[added_positions] = len(encoded.dictionary) + np.arange(
            len(added_positions)
        )
        ids = np.append(
            ids,
            np.array(
                [added_ids[words[position]] for position in added_positions], np.int32
            ),
        )
        ids, word_offsets = gather_sequences(
            ids,
            np.append(offsets, offsets[-1] + 1 + np.arange(len(added_positions))),
            word_indices,
        )
        return to_list_array(ids, word_offsets[lengths_to_offsets(word_counts)])

    def decode_array(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(id_lists)
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        valid_offsets = lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        joined = pc.binary_join(
            to_list_array(token_bytes.drop_null(), valid_offsets[offsets]),
            self.separator,
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _encoded(
        self, docs: DataFrame, build_columns: Callable[[pa.Array], list], ddl: str
    ) -> DataFrame:
        def encode_batch(batch: pa.RecordBatch) -> list:
            return [batch["doc_id"], *build_columns(self.encode_array(batch["text"]))]

        input_df = docs.select(col("doc_id").cast("long"), "text")
        return map_arrow_slices(
            input_df, encode_batch, f"doc_id long, {ddl}", _SLICE_BYTES
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        joined = pc.binary_join(
            to_list_array(words.cast(pa.binary()), np.array([0, len(words)])), b""
        )[0].as_py()
        is_word_end = np.zeros(len(joined), np.uint8)
        is_word_end[offsets[1:] - 1] = 1
        return self.byte_ids[is_word_end, np.frombuffer(joined, np.uint8)], offsets


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise the next unused one from U+0100."""
    unused_chars = map(chr, count(256))
    return [
        char if char.isprintable() and char != " " else next(unused_chars)
        for char in map(chr, range(256))
    ]
