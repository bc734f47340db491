"""Test byte-pair encoding and decoding against the tokenizers library."""

import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import get_executed_plan, table
from tests.llm.corpus import collect_by_id, documents, generate_text
from txnrisk.llm import queries
from txnrisk.llm.bpe import BytePairCodec
from txnrisk.runtime import create_local_dataframe

FRAGMENTS = [
    *"aaes'. \n\x1c\x85ΣİǅéÅ中😀½7\N{COMBINING ACUTE ACCENT}",
    "'ll",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def load(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return BytePairCodec.load(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request):
    return load(request.param)


def assert_matches_tokenizers(codecs, texts):
    codec, reference = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode_array(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode_array(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


@settings(deadline=None)
@given(st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_matches_reference_on_arbitrary_text(codecs, texts):
    assert_matches_tokenizers(codecs, texts)


def test_matches_reference_on_overlapping_pairs_long_words_and_first_two_unicode_planes(
    codecs,
):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    unicode_texts = [
        "A".join(characters[start : start + 16])
        for start in range(0, len(characters), 16)
    ]
    runs = [letter * length for letter in "a!o" for length in (2, 3, 4, 5, 9, 50_001)]
    assert_matches_tokenizers(
        codecs,
        [
            "",
            " ",
            "ΟΔΟΣ",
            generate_text(3_000, 0).replace(" ", ""),
            *runs,
            *unicode_texts,
        ],
    )


def test_token_digests_match_reference_without_shuffle(spark, small_dir):
    result, (_, reference) = queries.token_digests(spark, small_dir), load(
        queries.TOKENIZER_FILE
    )
    assert "Exchange" not in get_executed_plan(result)
    rows = collect_by_id(result)
    for doc in table(small_dir, "documents").itertuples():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        assert rows[doc.doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )


def test_round_trips_edge_case_rows_and_skips_unknown_ids(spark):
    codec, reference = load("byte_bpe_50k.json")
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " Twin\t😀"),
        (3, " Twin\t😀"),
        (4, generate_text(500_000, 0)),
    ]
    decoded = (
        codec.decode(codec.encode(documents(spark, rows))).orderBy("doc_id").collect()
    )
    assert decoded == [(doc_id, text or "") for doc_id, text in rows]
    assert codec.round_trip(documents(spark, [])).collect() == []

    invalid_df = create_local_dataframe(
        spark,
        [(1, None), (2, [-1, 64, None, 10**6, 127])],
        "doc_id long, ids array<int>",
    )
    assert sorted(codec.decode(invalid_df).collect()) == [
        (1, ""),
        (2, reference.decode([64, 127])),
    ]


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(ValueError, match="Unsupported normalizer"):
        BytePairCodec.load(tmp_path / "other.json")
