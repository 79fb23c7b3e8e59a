import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duewatch.errors import InputRefused
from duewatch.llm import jobs
from duewatch.llm.bpe import BytePairCodec, _Encoder, _read_vocabulary, merge_symbols
from duewatch.llm.pieces import PreTokenizer
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_frame

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'LL",
    "the",
    "aaa",
    "12",
    "é",
    " ",
    "\x1c",
    "<|endoftext|>",
    "<|",
    "=",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_PATH))


@pytest.fixture(scope="module")
def encoder() -> _Encoder:
    return _Encoder(_read_vocabulary(TOKENIZER_PATH))


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark, str(TOKENIZER_PATH))


def test_merge_symbols_orders_by_rank_then_position_and_skips_stale_entries():
    assert merge_symbols([1, 2, 3], {(1, 2): (1, 12), (2, 3): (0, 23)}) == [1, 23]
    assert merge_symbols([1, 1, 1], {(1, 1): (0, 11)}) == [11, 1]
    assert merge_symbols(
        [1, 2, 3, 4],
        {(2, 3): (0, 23), (1, 2): (1, 12), (23, 4): (2, 5), (1, 23): (3, 6)},
    ) == [1, 5]
    assert merge_symbols([], {}) == []


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"])).map(
        "".join
    )
)
def test_token_ids_match_reference_tokenizer(encoder, library, text):
    assert (
        encoder.encode(pa.array([text]))[0].as_py()
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("plane", range(17))
def test_pre_tokenizer_matches_reference_for_all_code_points(library, plane):
    code_points = (
        cp for cp in range(plane << 16, (plane + 1) << 16) if not 0xD800 <= cp < 0xE000
    )
    text = "".join(f"a{chr(cp)}1{chr(cp)}!" for cp in code_points)
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert not [
        pair
        for pair in zip(PreTokenizer()(text), expected, strict=True)
        if pair[0] != pair[1]
    ][:1]


def test_edge_case_and_long_texts_round_trip(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|><|endoftext|> b",
        make_text(1, 100_000),
        "ab" * 50_000,
        " " * 20_000,
    ]
    texts += ["a letter newer than Unicode 16: \U000323b0's"]
    documents = with_conflicting_columns(
        table(spark, [(None, text) for text in texts + texts[:5]])
    )
    rows = (
        documents.withColumn("ids", codec.encode("text"))
        .withColumn("back", codec.decode("ids"))
        .collect()
    )
    assert len(rows) == len(texts) + 5
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")
    assert table(spark, []).select(codec.round_trip("text")).isEmpty()


def test_decode_matches_reference_for_truncated_utf8_and_unknown_ids(
    spark, codec, library
):
    truncated_ids = library.encode("a😀").ids[:-1]
    id_lists = [truncated_ids, [64, 99_999, 65], [50_256], [], None, [None, -5, 64]]
    decoded = [
        row[0]
        for row in table(spark, zip(id_lists), "ids array<int>")
        .select(codec.decode("ids"))
        .collect()
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists[:4]),
        "",
        "a",
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "absent.json"])
def test_rejects_unsupported_or_missing_tokenizer(spark, name):
    with pytest.raises(InputRefused):
        BytePairCodec(spark, name)


def test_token_digests_job_matches_reference_tokenizer(spark, data, library):
    expected = []
    for document in read_frame(data, "documents").itertuples():
        ids = library.encode(document.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                document.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(jobs.token_digests(spark, data)) == sorted(
        expected, key=repr
    )
