import pytest

from clickmill import cli
from clickmill.schemas import ACTIVITY, COUNT_COLUMNS, OFFSET_RANGE, STATE_SNAPSHOT
from tests.support import (
    FIRST_HOUR,
    MIDNIGHT_MS,
    activity,
    append_file,
    line,
    collect_sorted_rows,
    write_lines,
)


@pytest.fixture
def run(warehouse, tmp_path, capsys):
    """Provide a helper that runs a CLI command on the test warehouse and returns stdout lines."""
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f"""
        landing_path = '{warehouse.settings.landing_path}'
        warehouse_path = '{warehouse.settings.warehouse_path}'
        history_path = '{tmp_path / "history"}'
        snapshots_path = '{tmp_path / "snapshots"}'
        skip_backlog = false
        """)

    def run_command(*args):
        cli.main(["--settings", str(settings_path), *map(str, args)])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_report_writes_all_products_and_prints_watched_products(
    spark, run, landing, tmp_path
):
    write_lines(
        landing / "clicks",
        *(line(product_id=product_id) for product_id in (1002, 7, 1001)),
    )

    output_lines = run("report", "--output", tmp_path / "report")

    assert [row.split("\t")[0] for row in output_lines] == [
        "product_id",
        "1001",
        "1002",
    ]
    assert spark.read.parquet(str(tmp_path / "report")).count() == 3


def test_valid_lines_are_queryable_and_invalid_lines_are_quarantined(
    spark, run, landing, tmp_path
):
    write_lines(landing / "clicks", line(retail_price=77), "[]")

    output_lines = run("sql", "SELECT sum(retail_price) AS sum FROM parsed_activities")
    run("quarantine", tmp_path / "rejects")

    assert "| 77|" in output_lines
    rejected_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_sorted_rows(rejected_df) == [("clicks", 2, "[]", "not_json")]


def test_landing_records_are_published_and_aggregated_by_day(run, warehouse, landing):
    write_lines(landing / "clicks", line(), line(action_code=2), "")

    run("publish")
    run("consume", "--once")
    hourly_counts = collect_sorted_rows(warehouse.hourly_totals.read(), *COUNT_COLUMNS)
    run("compact", "--day", "2025-03-30")
    run("restore-day", "2025-03-30")
    run("age-out", "2025-03-31")

    assert hourly_counts == [(2, 0, 1)]
    assert collect_sorted_rows(warehouse.aged_totals.read()) == [
        (1001, "site", MIDNIGHT_MS, 2, 0, 1, 1)
    ]


def test_exported_history_can_be_merged_into_daily_totals(
    run, warehouse, landing, tmp_path
):
    append_file(tmp_path / "history", ACTIVITY, [activity(action_code=1)])

    run("rebuild-days")
    run("export", landing)

    assert run("merge-landing") == ["merged 1 files"]
    assert collect_sorted_rows(warehouse.daily_totals.read(), *COUNT_COLUMNS) == [
        (2, 2, 0)
    ]


def test_imports_offsets_and_snapshots_from_another_consumer(run, warehouse, tmp_path):
    append_file(tmp_path / "offsets", OFFSET_RANGE, [("web", 0, 3, 8)])
    snapshots = [
        (batch_ms, 1001, "site", FIRST_HOUR, views, 0, 0)
        for batch_ms, views in [(0, 9), (4000, 1)]
    ]
    append_file(tmp_path / "snapshots", STATE_SNAPSHOT, snapshots)

    run("import-offsets", tmp_path / "offsets")
    run("follow-snapshots", "upsert", "--once")
    upserted_df = warehouse.hourly_totals.read()
    run("merge-snapshots")

    assert run("resume-offsets") == ['{"web": {"0": 8}}']
    assert collect_sorted_rows(upserted_df, "view_count") == [(1,)]
    assert collect_sorted_rows(warehouse.hourly_totals.read(), "view_count") == [(9,)]


def test_query_command_previews_predefined_query(run, odd_store):
    assert any("retired" in row for row in run("query", "resume_offsets", odd_store))
