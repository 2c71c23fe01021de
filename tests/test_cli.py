import pytest

from tallyfit import cli
from tallyfit.plans import exploration_sql
from tallyfit.plans.catalog import discover_jobs
from tests.support import assert_same_table, run_sql


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_run_writes_job_output(spark, small_dir, tmp_path):
    output = str(tmp_path / "result")
    cli.main(["run", "preview_rows", "--data", small_dir, "--output", output])
    assert_same_table(
        spark.read.parquet(output), run_sql(exploration_sql.PREVIEW_ROWS, small_dir)
    )


def test_run_rejects_folder_option_when_unsupported(small_dir, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "preview_rows", "--data", small_dir, "--folder", str(tmp_path)]
        )


def test_study_fails_without_valid_rows(tmp_path):
    (tmp_path / "other.csv").write_text("these,are\nnot,census,records\n")
    arguments = [
        "--csv",
        str(tmp_path / "other.csv"),
        "--folder",
        str(tmp_path / "results"),
    ]
    with pytest.raises(SystemExit, match="No row was usable"):
        cli.main(["study", "--no-header", *arguments])
