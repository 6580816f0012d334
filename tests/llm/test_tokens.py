"""Tests for encoding, token counts and token files, using the tokenizers library as the reference."""

import json
import os
import zlib
from hashlib import md5
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from skyledger.llm import queries, simple8b
from skyledger.llm.token_counts import (
    count_tokens,
    concat_fields_with_sections,
    split_into_sections,
    tokens_in,
)
from skyledger.llm.token_files import TokenFile, read_token_files, write_token_files
from skyledger.llm.tokenizer import DEFAULT_TOKENIZER, ByteLevelEncoder
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    empty_documents,
    edge_case_documents,
    random_text,
)
from tests.support import settings as session_settings

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_DEFINITION = (TOKENIZER_DIR / DEFAULT_TOKENIZER).read_text(encoding="utf-8")
LIBRARY = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = ByteLevelEncoder(TOKENIZER_DEFINITION)
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "the",
    "'s",
    "'",
    "12",
    "!",
    "é",
    "à",
    "😀",
    "<|endoftext|>",
    *"\t\r\x1c\x85\xa0   　",
]


def encode(text: str | None):
    return LIBRARY.encode(text or "", add_special_tokens=False)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_cached_encoder_matches_library_ids_and_spans(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    expected = list(map(encode, texts))
    (ids, offsets), spans = ENCODER.ids(column), ENCODER.spans(column)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        enc.ids for enc in expected
    ]
    assert list(zip(spans.starts, spans.ends)) == [
        span for enc in expected for span in enc.offsets
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("skyledger.llm.tokenizer.MEMORY_BYTES", 500)
    for text in (random_text(seed % 3, 300) for seed in range(7)):
        assert ENCODER.ids(pa.array([text]))[0].tolist() == encode(text).ids


def test_byte_level_encoder_does_not_support_normalizers():
    assert ByteLevelEncoder.suits(TOKENIZER_DEFINITION)
    assert not ByteLevelEncoder.suits(
        json.dumps(json.loads(TOKENIZER_DEFINITION) | {"normalizer": {"type": "NFC"}})
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("first", [2, 1]),
        ("middle", [2, 1]),
        ("last", [1, 2]),
        ("proportional", [1 + 4 / 6, 1 + 2 / 6]),
    ],
)
def test_token_crossing_section_boundary_is_assigned_by_rule(spark, rule, expected):
    # The tokens are "hello", " world" and "!"; the boundary between the first two sections falls after " wor".
    sections = [("a", 0, 9), ("b", 9, 99), ("all", -3, 12)]
    sections += [("empty", 7, 7), ("reversed", 9, 2), ("open", None, 5), None]
    schema = "text string, parts array<struct<name: string, start: int, end: int>>"
    docs = spark.createDataFrame(
        [("hello world!", sections), ("hello", None)], schema
    ).coalesce(1)
    first, second = (
        row.token_counts for row in count_tokens(docs, col("parts"), rule).collect()
    )
    assert [section.tokens for section in first.sections] == pytest.approx(
        [*expected, 3, 0, 0, 0, 0]
    )
    assert [section.crossing for section in first.sections] == [1, 1, 0, 0, 0, 0, 0]
    assert (first.total, second.total, second.sections) == (3, 1, [])


def test_edge_case_tokens_are_assigned_to_sections_by_midpoint(spark):
    docs = edge_case_documents(spark)
    counts_df = count_tokens(docs, split_into_sections(col("text")))
    assert counts_df.columns == docs.columns
    section_texts = ["Héllo 😀. ", "Then more\nand more\n", "😀 bye"]
    extra_df = count_tokens(
        documents(spark, ["".join(section_texts), "a\n", "\n\nb"]),
        split_into_sections(col("text")),
    )
    rows = (
        extra_df.select("text", "token_counts.*").collect()
        + counts_df.select("text", "token_counts.*").collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 3
    assert [
        rows[0].text[section.start : section.end] for section in rows[0].sections
    ] == section_texts
    for text, total, sections in rows:
        midpoints = [(start + end) // 2 for start, end in encode(text).offsets]
        assert total == len(midpoints) == sum(section.tokens for section in sections)
        assert all(
            section.tokens
            == sum(section.start <= mid < section.end for mid in midpoints)
            for section in sections
        )


def test_counts_tokens_per_field_with_custom_tokenizer(spark):
    text, sections = concat_fields_with_sections(["title", "missing", "content"])
    schema = "title string, missing string, content string"
    docs = spark.createDataFrame([("Good  Morning", None, "it is raining")], schema)
    counts_df = count_tokens(
        docs.withColumn("text", text),
        sections,
        tokenizer=str(TOKENIZER_DIR / "word_bpe_49k.json"),
    )
    assert counts_df.select(*map(tokens_in, docs.columns)).first() == (2, 0, 3)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8), st.data()
)
def test_simple8b_round_trips_arrays_and_slices(runs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[2**32 - 1, 0], *(rng.integers(2**bits, size=count) for bits, count in runs)]
    ).astype("u4")
    packed = simple8b.pack(ids)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(packed.unpack(), ids) and np.array_equal(
        packed.unpack(start, end), ids[start:end]
    )


def test_simple8b_packs_greedily_and_escapes_outliers():
    ids = np.array([6] * 40 + [1000] * 6 + [30_000] * 4, np.uint32)
    ids[7] = 4_000_000_000
    packed = simple8b.pack(ids)
    assert simple8b.COUNTS[packed.words >> 60].tolist() == [20, 20, 6, 4]
    assert packed.escapes.tolist() == [4_000_000_000]


def test_simple8b_escape_runs_use_no_payload_bits():
    ids = np.array([70_000] * 360 + [2] * 20_000, np.uint32)
    packed = simple8b.pack(ids)
    assert (packed.words[:2] >> 60).tolist() == [0, 1] and np.array_equal(
        packed.unpack(), ids
    )


def test_exported_edge_cases_are_read_back_in_order(spark):
    def sort_key(row):
        return row[0] is not None, row[0], md5((row[1] or "").encode()).hexdigest()

    expected, start = [], 0
    for doc_id, text, _ in sorted(EDGE_CASE_ROWS, key=sort_key):
        ids = np.array([*encode(text).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        queries.export_tokens(edge_case_documents(spark)).orderBy("start").collect()
        == expected
    )


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    duplicates_df = spark.range(0, 400, 1, 4).selectExpr(
        "7 AS doc_id", "'the same' AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_df = queries.export_tokens(duplicates_df, str(tmp_path))
    assert len(list(tmp_path.glob("*.s8b"))) == 4
    assert sorted(row.start for row in exported_df.collect()) == list(range(0, 1200, 3))


def test_token_files_are_self_contained_and_must_be_listed_and_intact(spark, tmp_path):
    texts = [random_text(n, n * 9) for n in range(100)]
    output_dir = tmp_path / "with space"
    write_token_files(
        documents(spark, texts), str(output_dir), end_id=50256, ids_per_file=1000
    )
    paths = sorted(output_dir.glob("*.s8b"))
    files = [TokenFile.from_bytes(path.read_bytes()) for path in paths]
    stored_tokens = [
        file.document(i).tolist() for file in files for i in range(len(file.doc_ids))
    ]
    assert len(files) > 1 and stored_tokens == [
        [*encode(text).ids, 50256] for text in texts
    ]
    assert sum(path.stat().st_size for path in paths) < 2.2 * sum(
        map(len, stored_tokens)
    )

    (output_dir / "0000000-0000000-of-a-lost-attempt.s8b").write_bytes(
        paths[0].read_bytes()
    )
    assert read_token_files(spark, str(output_dir)).count() == 100
    with pytest.raises(ValueError, match="damaged"):
        TokenFile.from_bytes(paths[0].read_bytes()[:-9])
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, texts), str(output_dir), end_id=2)


def test_empty_input_produces_no_counts_or_files(spark):
    assert (
        count_tokens(empty_documents(spark), split_into_sections(col("text"))).collect()
        == []
    )
    assert queries.export_tokens(empty_documents(spark)).collect() == []
