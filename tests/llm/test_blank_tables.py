"""Check that every report returns one row per document even when the input tables are almost entirely null."""

import pytest

from eigenlens.llm import queries

REPORT_QUERIES = [
    queries.token_digests,
    queries.benchmark_overlap,
    queries.license_notices,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.personal_data_spans,
    queries.similarity_classes,
]
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("blank")
    for name, schema in TABLE_SCHEMAS.items():
        rows = [(key, *[None] * schema.count(",")) for key in (None, None, 1, 2)] + [
            (1, 1, 1)
        ] * (name == "labels")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_report_handles_null_rows(spark, blank_dir, report):
    rows = report(spark, blank_dir).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 0, 1, 2]
    nullable_columns = {"doc_id", "class_id", "first_word", "last_word"}
    assert {
        name for row in rows for name, value in row.asDict().items() if value is None
    } <= nullable_columns
