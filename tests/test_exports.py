import math
from datetime import date
from itertools import product

from aftersale.sources import exports
from tests.builders import local_path, table, values
from tests.compare import assert_same_rows

# Synthetic edge cases for escaping and encoding: every string of one to three of these characters.
SPECIAL_CHAR_STRINGS = [
    "".join(parts)
    for parts in product(["", *'",\\\n\r\t #é\0\ufeff\u2028'], repeat=3)
    if any(parts)
]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = [
        (text, date(1, 1, 1), text)
        for text in [*SPECIAL_CHAR_STRINGS, "null", "x" * 100_000]
    ] + [(None, None, None)]
    original_df = table(spark, "first string, day date, last string", rows)
    exports.write_csv(original_df, str(tmp_path))
    assert_same_rows(
        exports.read_csv(spark, str(tmp_path), original_df.schema), original_df
    )


def test_csv_conforms_to_rfc_4180(spark, tmp_path):
    df = table(
        spark,
        "a string, b string, c string, d date",
        [('say "hi", \\', "", None, date(2026, 3, 5))],
    )
    [part_file] = local_path(exports.write_csv(df.coalesce(1), str(tmp_path))).glob(
        "part-*"
    )
    assert part_file.read_text() == 'a,b,c,d\n"say ""hi"", \\",,,2026-03-05\n'


def test_json_lines_round_trip_preserves_values_and_writes_explicit_nulls(
    spark, tmp_path
):
    amounts = [
        ("", 1.005),
        (None, None),
        ("nan", math.nan),
        ("far", -math.inf),
        ("tiny", 5e-324),
    ]
    original_df = table(
        spark,
        "text string, amount double",
        [(text, 0.1) for text in SPECIAL_CHAR_STRINGS] + amounts,
    )
    exports.write_json_lines(original_df, str(tmp_path))
    reloaded_df = exports.read_json_lines(spark, str(tmp_path), original_df.schema)
    assert_same_rows(reloaded_df.drop("field_count"), original_df)
    assert set(values(reloaded_df, "field_count")) == {2}


def test_reexport_overwrites_rows_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the export")
    for name in ("old", "new"):
        exports.write_csv(table(spark, "name string", [(name,)]), str(tmp_path))
    assert values(exports.read_csv(spark, str(tmp_path), "name string"), "name") == [
        "new"
    ]
    assert (tmp_path / "notes.txt").exists()
