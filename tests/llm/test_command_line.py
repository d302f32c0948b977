"""Tests for running the corpus jobs through the CLI."""

from __future__ import annotations

from airshed import cli
from airshed.llm.__main__ import CORPUS_APP


def run(spark, *args):
    return cli.run_job(
        spark, cli.build_parser(CORPUS_APP).parse_args(map(str, args)), CORPUS_APP
    )


def test_job_applies_options_and_writes_output(spark, sample_tables, tmp_path):
    io_args = ("--input", sample_tables, "--output", tmp_path)
    run(spark, "nearest_embeddings", *io_args, "--k", 2, "--query-every", 10**6)
    output_df = spark.read.parquet(str(tmp_path / "nearest_embeddings"))
    assert sorted((row.query_id, row.rank) for row in output_df.collect()) == [
        (0, 1),
        (0, 2),
    ]


def test_training_sequences_include_every_document(spark, data_folder, tmp_path):
    table_path = data_folder / "sf0.001/documents.parquet"
    result_df = run(
        spark,
        "training_sequences",
        "--table",
        f"documents={table_path}",
        "--output",
        tmp_path,
    )
    sequences = result_df.collect()
    assert max(len(sequence.ids) for sequence in sequences) == 4 * 2048
    packed_doc_ids = {doc_id for sequence in sequences for doc_id in sequence.doc_ids}
    assert packed_doc_ids == {
        row.doc_id for row in spark.read.parquet(str(table_path)).collect()
    }
