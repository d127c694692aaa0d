import inspect

import pytest

from haulscope import cli, jobs


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    for name in jobs.__all__:
        assert name in help_text
        assert list(inspect.signature(getattr(jobs, name)).parameters)[:2] == [
            "spark",
            "source",
        ]


def test_job_parameters_are_exposed_as_cli_options(run, source):
    source_dir = source(
        customers=[{"customer_name": "Rare"}, {"customer_name": "Regular"}],
        customer_orders=[{"customer_id": customer_id} for customer_id in (1, 2, 2)],
    )
    stdout = run("top_customers_by_orders", source_dir, "--top", "1")
    assert "Regular" in stdout and "Rare" not in stdout


def test_show_table_displays_saved_sql_script_result(run, empty, out, tmp_path):
    script = tmp_path / "mine.sql"
    script.write_text("-- name: answer\nSELECT 4200 + count(*) AS n FROM products")
    run("run_sql_statements", empty, "--script", str(script), "--output-dir", out)
    assert "4200" in run("show_table", f"{out}/statements/answer")
