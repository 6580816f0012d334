"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

import pytest

import corpus_pipeline
from skyledger.llm.corpus import CORPUS_SCHEMAS
from tests.llm.samples import EDGE_CASE_ROWS, replace_random_words, random_text


def write_tables(spark, data_dir, **tables) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def inputs_by_stage(monkeypatch) -> dict:
    """Capture each stage's input DataFrame, keyed by stage name."""
    captured_inputs = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs, data_dir: stage(
            spark, captured_inputs.setdefault(name, docs), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    return captured_inputs


def test_each_stage_removes_only_expected_documents(spark, tmp_path, inputs_by_stage):
    # The toxic terms are made up for this test.
    toxic_ids = set(range(100, 400, 6))
    benchmark_text = random_text("item", 25)
    texts = {
        n: random_text(n, 150) + (" zorgling zorgish" if n in toxic_ids else "")
        for n in range(100, 400)
    }
    texts |= {
        400: texts[101],
        401: replace_random_words(texts[103], 2, 0),
        402: f"{random_text(402, 900)} {benchmark_text} {random_text(-402, 90)}",
    }
    rows = [(n, text, f"source {n % 4}") for n, text in texts.items()] + EDGE_CASE_ROWS
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, source, text and len(text) or None)
            for doc_id, text, source in rows
        ],
        labels=[(n, 1, int(n in toxic_ids)) for n in range(100, 300)],
        benchmark=[(1, benchmark_text)],
    )
    exported = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()

    assert {docs.schema.simpleString() for docs in inputs_by_stage.values()} == {
        "struct<doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint>"
    }
    ids_by_stage = (
        [row.doc_id for row in docs.collect()] for docs in inputs_by_stage.values()
    )
    input_ids, non_toxic_ids, deduped_ids, decontaminated_ids, mixed_ids = ids_by_stage
    assert set(input_ids) - set(non_toxic_ids) == toxic_ids
    assert set(non_toxic_ids) - set(deduped_ids) == {400, 401, 6, None}
    assert set(deduped_ids) - set(decontaminated_ids) == {402}
    assert set(mixed_ids) <= set(decontaminated_ids) and len(mixed_ids) > len(
        decontaminated_ids
    )
    assert [row.doc_id for row in exported] == sorted(mixed_ids)
    assert [row.start for row in exported] == [0] + [
        row.start + row.n_tokens for row in exported[:-1]
    ]


def test_empty_tables_return_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
