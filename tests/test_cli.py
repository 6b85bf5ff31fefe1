"""Tests for the CLI. All identifiers and secrets are synthetic."""

from pathlib import Path

import pytest

from cloakroom.cli import main
from cloakroom.config import (
    ConfigError,
    Settings,
    open_provider,
    read_feed_specs,
    read_rules,
)
from cloakroom.plans.common import RULES
from tests.support import content, write_landing_files, table

SETTINGS = """
provider.kind = "stand-in"

[tokenize_files]
input_dir = "HERE/in"
output_dir = "HERE/out/{run:%Y%m%d}"

[[tokenize_files.files]]
filename = "a"
delimiter = ";"
col_position = [1]
tokengroup = ["ssn"]
tokentemplate = ["digits"]
dtype = ["int"]

[tokenize_table]
source.parquet = "HERE/people"
output = "HERE/tokenized"
rules = [{ column = "number", tokengroup = "ssn", tokentemplate = "digits", dtype = "int" }]

[export]
source.parquet = "HERE/tokenized"
ledger = "HERE/ledger"
outbox = "HERE/outbox"
order_by = ["id"]
rules = [{ column = "number", tokengroup = "ssn", tokentemplate = "digits" }]
rebuild_dir = "HERE/rebuilt"
csv_ledgers.number = "HERE/old.csv"

[reconcile]
master.parquet = "HERE/tokenized"
vault = { parquet = "HERE/tokenized", where = "id = 1" }
key = "number"
report_dir = "HERE/reports"
"""


@pytest.fixture
def command(spark, tmp_path):
    path = tmp_path / "jobs.toml"
    path.write_text(SETTINGS.replace("HERE", str(tmp_path)))
    return lambda name: main([name, str(path), "--run-time", "2026-01-05 02:00"])


def test_tokenize_files_fails_until_missing_file_arrives(command, tmp_path, capsys):
    assert command("tokenize-files") == 1
    assert "a: missing" in capsys.readouterr().out
    write_landing_files(tmp_path / "in", {"a": b"1-2;x\n"})
    assert command("tokenize-files") == 0
    assert content(tmp_path / "out/20260105/a") == "93\x01x\n"


def test_detects_undeclared_encoding_from_whole_file(command, tmp_path):
    write_landing_files(tmp_path / "in", {"a": "\n1-2;Zoë\n3;x\n".encode("utf-16-be")})
    assert command("tokenize-files") == 0
    assert content(tmp_path / "out/20260105/a") == "93\x01Zoë\n1\x01x\n"


def test_unresolved_values_cause_nonzero_exit_code(spark, command, tmp_path, capsys):
    vault = table(
        spark,
        "tokengroup string, token string, original_value string",
        [("ssn", "t", "1")],
    )
    vault.write.parquet(str(tmp_path / "vault"))
    path = tmp_path / "jobs.toml"
    provider_config = f'"vault"\nprovider.source.parquet = "{tmp_path}/vault"'
    path.write_text(path.read_text().replace('"stand-in"', provider_config))
    write_landing_files(tmp_path / "in", {"a": b"1;x\n2;y\n"})
    table(spark, "id int, number string", [(1, "t"), (2, "unknown")]).write.parquet(
        str(tmp_path / "tokenized")
    )
    assert command("tokenize-files") == command("export") == 1
    stdout = capsys.readouterr().out
    assert "1 fields emptied" in stdout and "1 unresolved" in stdout


def test_check_files_reports_errors_without_writing_output(command, tmp_path, capsys):
    write_landing_files(tmp_path / "in", {"a": b"1;x\n2\n3;x;y\n"})
    assert command("check-files") == 1
    assert capsys.readouterr().out == "a: too_wide, 3 rows, 1 short, 1 too_wide\n"
    assert not (tmp_path / "out").exists()


def test_watch_files_processes_landed_files(command, tmp_path, capsys):
    write_landing_files(tmp_path / "in", {"a": b"1-2;x\n"})
    assert command("watch-files") == 0
    assert capsys.readouterr().out == "a: ok, 1 rows in, 1 rows out\n"
    assert content(tmp_path / "out/20260105/a") == "93\x01x\n"


def test_tokenize_then_export_then_reconcile(spark, command, tmp_path, capsys):
    table(spark, "id int, number string", [(1, "1-2"), (2, "34")]).write.parquet(
        str(tmp_path / "people")
    )
    (tmp_path / "old.csv").write_text('number\n"93"\n')
    for name in (
        "tokenize-table",
        "import-ledger",
        "export",
        "compact-ledger",
        "rebuild-deliveries",
        "reconcile",
    ):
        assert command(name) == 0
    assert content(tmp_path / "outbox/20260105020000/detoken_20260105.csv.tkn").split(
        "\n"
    )[1:] == ["34\x0151", ""]
    assert (
        content(tmp_path / "reports/20260105020000/master_only_20260105020000.csv")
        == "id,number\n2,51\n"
    )
    assert content(tmp_path / "rebuilt/run-1/detoken_20260105.csv.tkn").endswith(
        "\n12\x0193\n"
    )
    assert "master_only: 1" in capsys.readouterr().out


def test_example_settings_are_valid_and_read_secrets_from_environment(
    spark, monkeypatch
):
    settings = Settings.load(Path(__file__).parents[1] / "examples/jobs.toml")
    assert read_rules(settings["tokenize_table"]) == list(RULES)
    assert read_feed_specs(spark, settings["tokenize_files"]).first().col_position == [
        22,
        23,
    ]
    monkeypatch.delenv("TOKEN_SERVICE_KEY", raising=False)
    with pytest.raises(ConfigError, match="TOKEN_SERVICE_KEY"):
        open_provider(spark, settings["provider"])
    # Dummy API key for this test.
    monkeypatch.setenv("TOKEN_SERVICE_KEY", "hush")
    assert (
        open_provider(spark, settings["provider"]).service.auth_headers["X-Api-Key"]
        == "hush"
    )
