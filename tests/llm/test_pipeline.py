"""End-to-end tests for the corpus pipeline, using documents crafted to exercise each stage."""

import corpus_pipeline
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_words,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_data(spark, input_dir, documents):
    rows = [
        (doc_id, text, "en", None, None if text is None else len(text))
        for doc_id, text in documents
    ]
    with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        str(input_dir / "documents.parquet")
    )
    items = [(1, " ".join(generate_words("item", 30)))]
    table(spark, items, "item_id long, text string").write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    return str(input_dir)


def test_pipeline_chains_stages_and_reuses_outputs_on_rerun(
    spark, tmp_path, library_tokenizer
):
    clean_docs = {
        doc_id: " ".join(generate_words(doc_id, 120)) for doc_id in [*range(40), None]
    }
    # The email address is synthetic.
    pii_text = " ".join([*generate_words("private", 120), "someone@example.com"])
    dirty_docs = {
        100: "too short",
        101: None,
        102: "$$$ ".join(generate_words("junk", 120)),
        103: clean_docs[3],
        104: clean_docs[4] + " and more",
        105: " ".join(generate_words("leak", 100) + generate_words("item", 30)),
        106: pii_text,
    }
    input_dir = write_input_data(
        spark, tmp_path, [*clean_docs.items(), *dirty_docs.items(), (5, clean_docs[5])]
    )
    output_dir = tmp_path / "out"
    encoded = {
        row.doc_id: row
        for row in corpus_pipeline.run(spark, input_dir, str(output_dir)).collect()
    }

    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    stage_rows = [df.collect() for df in stage_dfs]
    remaining_dirty_ids = [
        {row.doc_id for row in rows} & dirty_docs.keys() for rows in stage_rows
    ]
    assert remaining_dirty_ids == [{103, 104, 105, 106}, {105, 106}, {106}, {106}]
    assert len(stage_rows[-1]) == len(clean_docs) + 1 and preserves_conflicting_columns(
        stage_rows[-1]
    )
    decoded = {
        doc_id: library_tokenizer.decode(row.token_ids)
        for doc_id, row in encoded.items()
    }
    pseudonymised_text = decoded.pop(106)
    assert decoded == clean_docs and all(row.lossless for row in encoded.values())
    assert (
        pseudonymised_text != pii_text
        and pseudonymised_text.split()[:-1] == pii_text.split()[:-1]
    )

    output_paths = sorted(output_dir.rglob("*"))
    assert corpus_pipeline.run(spark, input_dir, str(output_dir)).count() == len(
        encoded
    )
    assert sorted(output_dir.rglob("*")) == output_paths


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_data(spark, tmp_path, [])).collect()
        == []
    )
