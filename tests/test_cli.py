import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import make_command, make_header_payment, make_line_payment
from tillstream import Settings, read_table
from tillstream.cli import main
from tillstream.jobs import JOBS


def test_cli_arguments_override_settings_file(spark, source, output, tmp_path):
    source.headers(make_header_payment("A", 0))
    source.lines(
        make_line_payment("A_1", 20, sub_order_status="8"),
        make_line_payment("A_2", 50, sub_order_status="8"),
    )
    settings_path = tmp_path / "job.toml"
    settings_path.write_text('window_seconds = 60\npaid_status = "8"\n')
    path_args = ["--source", source.path, "--output", output]
    main(
        [
            "paid_lines_backfill",
            *path_args,
            "--settings",
            str(settings_path),
            "--window-seconds",
            "30",
        ]
    )
    assert collect_sorted_rows(
        read_table(spark, f"{output}/paid_lines"), "sub_order_id"
    ) == [("A_1",)]


def test_report_accepts_job_options_and_writes_to_named_table(spark, source, output):
    source.commands(make_command(0, "zadd", member="a", amount=3))
    main(
        [
            "keyed_score_range_count",
            "--source",
            source.path,
            "--output",
            output,
            "--ranges",
            "[3,4)",
            "(3,4)",
        ]
    )
    assert collect_sorted_rows(
        read_table(spark, f"{output}/keyed_score_range_count")
    ) == [("k", "(3,4)", 0), ("k", "[3,4)", 1)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "bad",
    [
        {"windw_seconds": 5},
        {"window_seconds": "5"},
        {"slide_seconds": 9},
        {"start": "soon"},
        {"join_salts": 0},
        {"lateness_seconds": -1},
        {"excluded_categories": [293]},
        {"jdbc_options": ["user"]},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        Settings.load(**bad)
