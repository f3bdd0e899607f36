"""Test the corpus pipeline on injected cases. The toxic word, email address and benchmark item are synthetic."""

import pyarrow as pa

import corpus_pipeline
from loadwright.llm.pieces import read_model
from loadwright.sources.small import create_local_df
from tests.llm.corpora import create_corpus_df, replace_random_words, generate_text

BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)}
TOXIC_TEXTS = {
    doc_id: f"{generate_text(doc_id, 60)} grubwart {generate_text(-doc_id, 60)}"
    for doc_id in range(100, 140)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: replace_random_words(CLEAN_TEXTS[2], 1, 1),
    202: f"{generate_text(202, 80)} {BENCHMARK_ITEM} {generate_text(-202, 80)}",
    203: "write to someone@example.org today",
    204: None,
    205: TOXIC_TEXTS[100].replace("grubwart ", ""),
}


def write_tables(spark, data_dir, texts):
    docs_df = create_corpus_df(
        spark,
        [*texts.items(), *list(texts.items())[:1]],
        ["score", "leaks", "spans", "ids", "doc"],
    )
    labels = [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in texts if doc_id < 135]
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    items_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
    )
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    expected_dtypes = write_tables(
        spark, tmp_path, CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS
    ).dtypes
    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda session, docs_df, data_dir: stage(
            session, stage_inputs.setdefault(name, docs_df), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).sort("doc_id").collect()

    assert all(docs_df.dtypes == expected_dtypes for docs_df in stage_inputs.values())
    ids_per_stage = [
        {row.doc_id for row in docs_df.collect()} for docs_df in stage_inputs.values()
    ]
    assert [
        before - after for before, after in zip(ids_per_stage, ids_per_stage[1:])
    ] == [set(TOXIC_TEXTS), {200, 201}, {202}, set()]
    assert stage_inputs["tokens"].filter("n_chars <> length(text)").isEmpty()
    decoded_texts = read_model().decode(pa.array([row.ids for row in rows])).to_pylist()
    assert decoded_texts == [
        *CLEAN_TEXTS.values(),
        "write to <EMAIL> today",
        "",
        INJECTED_TEXTS[205],
    ]
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
