"""Test the CLI commands as a scheduler would invoke them."""

import pytest

from earnmark.cli import main
from earnmark.sources.store import Store
from tests.sample_day import FIRST_DAY_FILES
from tests.support import write_landing_files, make_log_entries, write_tables


def test_daily_run_and_reporting_commands(spark, tmp_path, inbox, capsys):
    write_landing_files(inbox, FIRST_DAY_FILES)
    root = str(tmp_path / "store")
    output = str(tmp_path / "report")
    options = ["--store", root, "--calendar", "2024-05-01..2024-05-03"]
    main(["run", "--landing", str(inbox), *options])

    main(["statements", "--export", str(tmp_path / "statements"), *options])
    month, folder = capsys.readouterr().out.split()
    statements = spark.read.csv(folder, header=True).select(
        "marketing_source", "total_commission"
    )
    assert (month, dict(statements.collect())) == (
        "2024-05-01",
        {"blog": "187", "forum": "12"},
    )

    main(
        ["query", "--name", "unmapped_operators", "--tables", root, "--output", output]
    )
    assert [row.operator for row in spark.read.parquet(output).collect()] == ["Zed"]

    with pytest.raises(SystemExit, match="1"):
        main(["publish", *options])


def test_adopt_and_table_maintenance_commands(spark, tmp_path, inbox, capsys):
    root = str(tmp_path / "store")
    tables_dir = write_tables(
        tmp_path / "tables",
        file_load_log=make_log_entries(
            "manual/2024-05-01.csv", "manual/2024-05-01.csv"
        ),
        raw_manual=[
            (None, "s", "x", "111", None, None, 1),
            (None, "s", "x", "222", None, None, 2),
        ],
    )

    def run_cli(command: str, *options: str) -> str:
        main([command, "--store", root, *options])
        return capsys.readouterr().out

    run_cli("adopt", "--tables", tables_dir)
    write_landing_files(inbox, {"manual/2024-05-01.csv": "h\n,s,x,333,,\n"})
    run_cli("load", "--landing", str(inbox))
    assert run_cli("rollback", "--since", "2024-06-01") == "1 files rolled back\n"
    assert run_cli("purge", "--before", "2024-06-01") == "1 versions deleted\n"
    run_cli("compact", "--feed", "manual")
    run_cli("consolidate", "--table", "file_load_log")
    run_cli("upsert", "--model", "operator")
    run_cli(
        "refresh", "--tables", "clean_manual", "--calendar", "2024-05-01..2024-05-01"
    )
    run_cli("stream", "--name", "live_current_files", "--tables", tables_dir)

    store = Store(spark, root)
    assert "|222 " in run_cli("show", "--table", "upserted_operator_commission")
    assert store.read("clean_manual").first().raw_earnings == 222
    assert store.read("live_current_files").first().versions == 2
    obsolete_folders = run_cli("obsolete").split()
    assert obsolete_folders and all(
        folder.startswith(store.root) for folder in obsolete_folders
    )
    assert not any(
        f.startswith(tuple(obsolete_folders)) for f in store.table("raw_manual").folders
    )
