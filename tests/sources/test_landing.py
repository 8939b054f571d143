from clickmill.session import configured
from clickmill.sources import landing as landing_files
from tests.support import make_df, collect_sorted_rows, write_lines

SPECIAL_CHAR_FILE_NAMES = ["a b+c.jsonl", "100%25[1]{2}.jsonl"]


def test_special_characters_in_file_names_are_treated_literally(spark, landing):
    for name in [*SPECIAL_CHAR_FILE_NAMES, ".incomplete"]:
        write_lines(landing / name, "x\ry", "")

    file_names = [
        name
        for (name,) in collect_sorted_rows(
            landing_files.list_landing_entries(spark, str(landing))
        )
    ]

    assert file_names == sorted(SPECIAL_CHAR_FILE_NAMES)
    assert collect_sorted_rows(
        landing_files.read_lines(spark, str(landing), file_names)
    ) == [(name, text) for name in file_names for text in ("", "x\ry")]


def test_line_numbers_are_consecutive_across_file_splits(spark, landing):
    line_counts = {"long.jsonl": 3000, "short.jsonl": 2}
    for name, line_count in line_counts.items():
        write_lines(landing / name, *map(str, range(1, line_count + 1)))

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_lines = collect_sorted_rows(
            landing_files.read_numbered_lines(spark, str(landing))
        )

    assert numbered_lines == [
        (name, line_no, str(line_no))
        for name in line_counts
        for line_no in range(1, line_counts[name] + 1)
    ]


def test_restored_landing_folder_matches_archive(spark, tmp_path):
    file_names = [*SPECIAL_CHAR_FILE_NAMES, "", "_hidden", "srv/é=1:2"]
    lines = sorted((name, text) for name in file_names for text in ("", " a\r", "😀"))
    archive_df = make_df(spark, "file_name string, line_text string", lines)

    path = landing_files.restore_landing_folder(archive_df, str(tmp_path / "restored"))

    assert collect_sorted_rows(landing_files.read_lines(spark, path)) == lines
