import json
from pathlib import Path

import pytest

from billgauge import cli
from billgauge.sinks.tables import read_published
from tests.comparing import rows
from tests.odd_tables import REPORTS

PERIODS = [key.removesuffix(".csv") for key in REPORTS]
COST_PER_NAME = (
    "SELECT name, sum(pvCost) AS metric_cost FROM `report-current.csv` GROUP BY name"
)


@pytest.fixture
def bucket(tmp_path) -> Path:
    (tmp_path / "bills").mkdir()
    return tmp_path / "bills"


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def read_exported_lines(export_dir: str | Path) -> list[str]:
    part_files = sorted(Path(export_dir).glob("**/bucket=bills/part-*"))
    return "".join(part_file.read_text() for part_file in part_files).splitlines()


def test_cli_runs_bundled_query_on_report_with_missing_columns(
    bucket, command, tmp_path
):
    (bucket / REPORTS[0]).write_text(
        "type,operation,name,end,start,pvCost\npod,run,web,e,s,.5"
    )
    assert command("start", "--bucket", bucket, "--home", tmp_path / "home") == 0
    assert read_exported_lines(tmp_path / "home" / "export")[-1] == (
        'billing_report_cost{currency="USD",item_description="web",item_type="pod",operation="run",'
        'period="s-e",product="web",resourceId="web",usage_type="pv",usage_unit="0"} 0.5'
    )


def test_cli_runs_builtin_queries_and_lists_obsolete_outputs(
    spark, command, odd_tables, tmp_path, capsys
):
    assert command("list") == 0
    assert "usage_rollup" in capsys.readouterr().out
    query_args = (
        "query",
        "usage_rollup",
        "--data",
        odd_tables,
        "--output",
        tmp_path / "kept",
    )
    for run in range(3):
        assert command(*query_args, "--result", tmp_path / f"result{run}") == 0
    published_df = read_published(spark, str(tmp_path / "kept"))
    assert (
        rows(published_df) == rows(spark.read.parquet(str(tmp_path / "result2"))) != []
    )

    assert command("obsolete", tmp_path) == 0
    assert capsys.readouterr().out.split() == [str(min((tmp_path / "kept").iterdir()))]
