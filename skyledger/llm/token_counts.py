"""Token counts per section or field, computed by tokenizing each document once.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not sum to the document
total. Instead, token character spans are joined to section spans. Both are in text order, so this is a merge join.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    struct,
    substring_index,
    transform,
    when,
)

from skyledger.llm.arrays import (
    flatten_lists,
    to_list_column,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
)
from skyledger.llm.tasks import to_struct_column, make_text_udf
from skyledger.llm.tokenizer import (
    ENCODING_SLICE_BYTES,
    encoder_for,
    broadcast_tokenizer,
)

# Each rule selects a subspan of a token [start, end). A section is allocated the fraction of the subspan it overlaps.
CROSSING_RULES = {
    "first": lambda start, end: (start, start + 1),
    "middle": lambda start, end: ((start + end) // 2, (start + end) // 2 + 1),
    "last": lambda start, end: (end - 1, end),
    "proportional": lambda start, end: (start, end),
}
TOKEN_COUNTS_SCHEMA = """struct<total: long,
    sections: array<struct<name: string, start: long, end: long, tokens: double, crossing: long>>>"""


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "middle",
    tokenizer: str | None = None,
) -> DataFrame:
    """Add a ``token_counts`` struct with the document ``total`` and a ``tokens`` count for each of its ``sections``.

    ``sections`` is an array of structs with ``name``, ``start`` and ``end`` (zero-based code points, end exclusive).
    ``crossing`` counts the tokens that partially overlap a section. ``rule`` assigns each such token to the section
    containing its "first", "middle" or "last" character (the later middle one on a tie); "proportional" splits it by
    character overlap. Counts sum to the total when sections cover the text exactly. Overlaps and gaps are allowed.

    Sections are clipped to the text, and null or reversed bounds give an empty section. Null arrays and null text are
    treated as empty. Rows are not deduplicated, and an existing ``token_counts`` column is replaced.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"rule must be one of {', '.join(CROSSING_RULES)}")
    count_batch = partial(
        _count_section_tokens, broadcast_tokenizer(docs.sparkSession, tokenizer), rule
    )
    count_udf = make_text_udf(
        docs.sparkSession, count_batch, TOKEN_COUNTS_SCHEMA, ENCODING_SLICE_BYTES
    )
    return docs.withColumn(
        "token_counts", count_udf("text", transform(sections, _normalize_section))
    )


def tokens_in(name: str) -> Column:
    """Sum the token counts of all sections called ``name``. Requires the output of ``count_tokens``."""
    matching_sections = F.filter(
        "token_counts.sections", lambda section: section["name"] == name
    )
    return aggregate(
        matching_sections, lit(0.0), lambda total, section: total + section["tokens"]
    )


def split_into_sections(text: Column) -> Column:
    """Split text into contiguous "lead" (first sentence), "body" and "footer" (last line) sections.

    The lead never extends past the first line, and single-line text has an empty footer.
    """
    text = coalesce(text, lit(""))
    lead_end = length(regexp_extract(text, r"\A[^.!?\n]*+[.!?]*+[ \n]?", 0))
    footer_length = when(
        text.contains("\n"), length(substring_index(text, "\n", -1))
    ).otherwise(0)
    end = length(text)
    return array(
        _build_section("lead", lit(0), lead_end),
        _build_section("body", lead_end, end - footer_length),
        _build_section("footer", end - footer_length, end),
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text of ``fields`` and one section per field. Sections exclude the separators."""
    values = [coalesce(col(field), lit("")) for field in fields]
    start = lit(0)
    sections = []
    for field, value in zip(fields, values):
        sections.append(_build_section(field, start, start + length(value)))
        start += length(value) + len(separator)
    return concat_ws(separator, *values), array(*sections)


def _build_section(name: str | Column, start: Column, end: Column) -> Column:
    return struct(
        lit(name).alias("name"),
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
    )


def _normalize_section(section: Column) -> Column:
    bounds = (
        when(section["start"] <= section["end"], section[name]).otherwise(0)
        for name in ("start", "end")
    )
    return _build_section(section["name"].cast("string"), *bounds)


def _count_section_tokens(
    tokenizer: Broadcast, rule: str, texts: pa.Array, section_lists: pa.Array
) -> pa.Array:
    """Count section tokens in one merge per batch, offsetting positions as if the texts were concatenated with gaps."""
    tokens = encoder_for(tokenizer.value).spans(texts)
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    text_starts = sizes_to_offsets(lengths + 1)[:-1]
    token_starts = tokens.starts + np.repeat(text_starts, np.diff(tokens.offsets))
    token_ends = token_starts + np.maximum(tokens.ends - tokens.starts, 1)

    sections, offsets = flatten_lists(section_lists)
    rows = offsets_to_row_indices(offsets)
    bounds = {
        name: sections.field(name).to_numpy().clip(0, lengths[rows])
        for name in ("start", "end")
    }
    section_starts = bounds["start"] + text_starts[rows]
    section_ends = bounds["end"] + text_starts[rows]

    # Among the tokens overlapping a section, a contiguous range is fully contained; the rest cross a boundary.
    overlap_start = np.searchsorted(token_ends, section_starts, "right")
    overlap_end = np.where(
        section_starts < section_ends,
        np.searchsorted(token_starts, section_ends),
        overlap_start,
    )
    inner_start = np.searchsorted(token_starts, section_starts).clip(
        overlap_start, overlap_end
    )
    inner_end = np.searchsorted(token_ends, section_ends, "right").clip(
        inner_start, overlap_end
    )
    num_crossing = (inner_start - overlap_start) + (overlap_end - inner_end)
    crossing_ranges = np.column_stack([overlap_start, inner_end]), np.column_stack(
        [inner_start - overlap_start, overlap_end - inner_end]
    )
    crossing_indices = ranges(crossing_ranges[0].ravel(), crossing_ranges[1].ravel())
    span_starts, span_ends = CROSSING_RULES[rule](
        token_starts[crossing_indices], token_ends[crossing_indices]
    )
    overlap = np.minimum(span_ends, np.repeat(section_ends, num_crossing)) - np.maximum(
        span_starts, np.repeat(section_starts, num_crossing)
    )
    allocated = row_sums(
        overlap.clip(0) / (span_ends - span_starts),
        sizes_to_offsets(num_crossing),
        np.float64,
    )

    counts = {"tokens": inner_end - inner_start + allocated, "crossing": num_crossing}
    section_counts = to_struct_column(
        {"name": sections.field("name"), **bounds, **counts}
    )
    return to_struct_column(
        {
            "total": np.diff(tokens.offsets),
            "sections": to_list_column(section_counts, offsets),
        }
    )
