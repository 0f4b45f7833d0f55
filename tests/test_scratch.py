from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from billgauge.concurrency import run_concurrently
from billgauge.scratch import scratch_scope, get_checkpoint_dir, stage
from billgauge.session import build_session, create_report_session


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_stage_materializes_rows_in_checkpoint_dir(spark):
    staged_df = stage(spark.range(10).withColumn("random", F.expr("uuid()")), "random")
    assert staged_df.collect() == staged_df.collect()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir) for file in get_input_files(staged_df)
    )


def test_scratch_scope_deletes_only_files_staged_inside_it(spark):
    unscoped_files = get_input_files(stage(spark.range(3), "outside"))
    with scratch_scope(spark):
        (staged_df,) = run_concurrently(spark, lambda: stage(spark.range(3), "inside"))
        scoped_files = get_input_files(staged_df)
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert all(file.exists() for file in unscoped_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_report_session_inherits_checkpoint_dir_set_on_reused_session(
    spark, tmp_path, monkeypatch
):
    # Make the builder reuse a throwaway session so other tests keep their configuration.
    monkeypatch.setattr(SparkSession, "_instantiatedSession", spark.newSession())
    session = create_report_session(
        build_session({"spark.checkpoint.dir": str(tmp_path)})
    )
    assert stage(session.range(3), "numbers").count() == 3
    assert len(list(tmp_path.glob("*/numbers-*"))) == 1
