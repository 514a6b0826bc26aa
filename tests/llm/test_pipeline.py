"""End-to-end pipeline tests on a corpus with one injected case per stage. The email address is synthetic."""

import hashlib

import corpus_pipeline
from eigenlens import storage
from eigenlens.llm.documents import DOCUMENT_COLUMNS
from tests.llm.corpus import create_edge_case_documents, create_documents_df, prose


def _write_input_tables(spark, path, docs):
    docs.write.parquet(f"{path}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, prose("exam", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_handles_its_case_and_preserves_clean_documents(
    spark, tmp_path, ranks
):
    clean_texts = [prose(seed) for seed in range(60)]
    cases_by_stage = {
        "quality_rules": prose("junk").replace(" ", "### "),
        "near_duplicates": f"{clean_texts[3]} one more",
        "decontamination": f"{prose('leak')} {prose('exam', 20)}",
        "personal_data": f"{prose('letter')} ann@example.org",
    }
    docs, _ = create_edge_case_documents(
        spark, [*clean_texts, *cases_by_stage.values()]
    )
    input_dir, expected = _write_input_tables(spark, tmp_path, docs), {
        *clean_texts,
        *cases_by_stage.values(),
        prose("no id"),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = storage.materialize_as_table(stage(spark, docs, input_dir))
        expected = expected - {cases_by_stage[name]} | (
            {f"{prose('letter')} [EMAIL]"} if name == "personal_data" else set()
        )
        assert (
            tuple(docs.columns) == DOCUMENT_COLUMNS
            and {row.text for row in docs.collect()} == expected
        )
    digests = sorted(
        row.decoded_sha256 for row in corpus_pipeline.run(spark, input_dir).collect()
    )
    assert digests == sorted(
        hashlib.sha256(text.encode()).hexdigest() for text in expected
    )


def test_empty_input_produces_no_tokens(spark, tmp_path, ranks):
    assert not corpus_pipeline.run(
        spark, _write_input_tables(spark, tmp_path, create_documents_df(spark, []))
    ).collect()
