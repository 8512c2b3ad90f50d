"""Test the corpus jobs' parity with reference SQL, CLI execution and physical plans."""

import re

import duckdb
import pytest

from tests.comparing import assert_same_rows
from tillcast import cli
from tillcast.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    "job",
    [jobs.exact_neighbours, jobs.near_duplicate_groups, jobs.deduplicated_passages],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(getattr(jobs_sql, job.__name__.upper())).to_arrow_table()
    actual = job(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize(
    "job",
    [jobs.benchmark_contamination, jobs.license_matches, jobs.personal_data_spans],
)
def test_jvm_only_job_has_no_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch, capsys, job
):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    job(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert "documents.parquet" in plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_corpus_job_runs_from_cli(spark, sample_dir, tmp_path):
    cli.main(
        [
            "shuffled_shards",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path),
            "--n-shards",
            "3",
        ],
        [jobs],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").select("shard").distinct().count() == 3
    )
