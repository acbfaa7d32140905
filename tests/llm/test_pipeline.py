"""End-to-end tests for the corpus pipeline. A made-up word stands in for toxic language."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run_pipeline
from marginmill.llm.packing import explode_sequence_segments
from marginmill.storage.scratch import stage
from tests.llm.corpus import documents, apply_random_edits, random_text

LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_filters_content_and_preserves_clean_documents(spark, tmp_path):
    clean = {i: random_text(i, 200, vocabulary=10**5) for i in range(60)}
    clean |= {
        60: None,
        61: "",
        62: random_text(62, 100_000, vocabulary=10**5),
        None: "no id",
    }
    toxic = {
        i: f"{random_text(i, 200, vocabulary=10**5)} grumbok" for i in range(100, 120)
    }
    duplicates = {200: clean[1], 201: apply_random_edits(clean[2], 2, 0)}
    passage = " ".join(clean[3].split()[50:110])
    passage_duplicates = {
        300: f"{random_text(300, 90)}\n{passage} the end",
        301: passage,
    }
    docs_df = documents(
        spark,
        [*(clean | toxic | duplicates | passage_duplicates).items(), (4, clean[4])],
        partitions=2,
    )
    docs_df = docs_df.withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "n_removed": F.lit("mine"),
            "row": F.lit(1),
        }
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(doc_id, int(doc_id in toxic)) for doc_id in (*range(60), *toxic)]
    spark.createDataFrame(label_rows, LABELS_SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    expected_by_stage = [
        clean | duplicates | passage_duplicates,
        clean | passage_duplicates,
        clean | {300: f"{random_text(300, 90)}\nthe end"},
    ]
    result_df = docs_df
    for (name, transform), expected in zip(STAGES, expected_by_stage):
        result_df = stage(transform(spark, result_df, str(tmp_path)))
        rows = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes
        assert {row.doc_id: row.text for row in rows} == expected and len(rows) == len(
            expected
        ) + (name == "toxicity")
        assert all(
            row[2:] == (None if row.text is None else len(row.text), "mine", 1)
            for row in rows
        )

    assert {
        segment.doc_id
        for segment in explode_sequence_segments(
            run_pipeline(spark, str(tmp_path))
        ).collect()
    } == expected_by_stage[-1].keys()


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert run_pipeline(spark, str(tmp_path)).collect() == []
