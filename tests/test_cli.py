import pytest

from linkrank.cli import COMMANDS, main
from tests.support import timestamp_at, link_table, read_output_lines, write_files


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: linkrank {command}" in capsys.readouterr().out


def test_power_rank_writes_ranks_and_reports_errors(spark, tmp_path, capsys):
    # The malformed line is synthetic.
    command = [
        "power-rank",
        write_files(tmp_path / "in", edges="1\t2\noops\n"),
        str(tmp_path / "out"),
    ]
    assert main([*command, "--strict"]) == main([*command, "--damping", "2"]) == 1
    assert main([*command, "--steps", "1", "--damping", "0.5", "--single-file"]) == 0
    assert sorted(read_output_lines(tmp_path / "out" / "ranks")) == [
        "(1,0.75)",
        "(2,1.25)",
    ]
    assert main(command) == 1
    stderr = capsys.readouterr().err
    assert "oops" in stderr and "damping must" in stderr and "already exists" in stderr


def test_accepts_table_date_stream_and_query_arguments(
    spark, data_dir, tmp_path, capsys
):
    links_path = str(tmp_path / "links")
    link_table(spark, [(1, 2, 1.0, timestamp_at(0))]).write.parquet(links_path)
    assert (
        main(
            [
                "backfill-history",
                links_path,
                str(tmp_path / "a"),
                "--weeks",
                "2024-01-01",
                "--steps",
                "1",
            ]
        )
        == 0
    )
    assert main(["stream-degrees", links_path, str(tmp_path / "b")]) == 0
    assert (
        main(
            [
                "query",
                "graph_summary",
                str(data_dir / "sf0.001"),
                "--output",
                str(tmp_path / "c"),
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "2024-01-01|  2|1.42" in stdout
        and "first_seen" in stdout
        and "mutual_pairs" in stdout
    )
