"""Tests for strict parsing of delimited lines. The malformed lines are synthetic test data."""

import pytest

from farflung import Layout, parse_lines, read_text_lines, reject_lines
from farflung.sources.lines import classify_lines, infer_layout

LAYOUT = Layout(
    {"n": "int", "name": "string", "big": "bigint", "x": "double"}, separators=";,"
)

WELL_FORMED = {
    "1,a,2,3.5": (1, "a", 2, 3.5),
    "007;a,b;-0;4": (7, "a,b", 0, 4.0),
    '-2147483648, "a" ,9223372036854775807,-0.25': (
        -(2**31),
        ' "a" ',
        2**63 - 1,
        -0.25,
    ),
    f"{'0' * 40}1,a,2,1{'0' * 308}": (1, "a", 2, 1e308),
}
MALFORMED = {
    "": (1, "field_count", None),
    "1,a,2,3,": (5, "field_count", None),
    "1,a;b,2,3": (2, "field_count", None),
    "1,,x,3": (4, "empty_field", 2),
    "2147483648,a,2,3": (4, "bad_number", 1),
    "1.0,a,2,3": (4, "bad_number", 1),
    "1,a,9223372036854775808,3": (4, "bad_number", 3),
    f"1,a,2,2{'0' * 308}": (4, "bad_number", 4),
    **{
        f"1;a;2;{x}": (4, "bad_number", 4)
        for x in ("3,5", "NaN", "1e3", "+3", "3.", " 3", "٣")
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_every_line_is_parsed_or_rejected(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    lines_df = session.createDataFrame(zip([*WELL_FORMED, *MALFORMED]), "line string")
    parsed_df = parse_lines(lines_df, LAYOUT).filter("n < 100")
    assert {row.line: row[1:] for row in parsed_df.collect()} == WELL_FORMED
    assert {
        row.line: row[1:] for row in reject_lines(lines_df, LAYOUT).collect()
    } == MALFORMED
    classified = classify_lines(lines_df, LAYOUT).collect()
    assert [row[:4] for row in classified if row.outcome == "loaded"] == list(
        WELL_FORMED.values()
    )
    assert {
        r.reject.line: r.reject[:3] for r in classified if r.outcome == "rejected"
    } == MALFORMED


def test_infers_narrowest_compatible_types(spark):
    raw_lines = [f"007|{2**31}|1|{2**63}|1e3|", "|-1|0.5|1| 2|", "too|few"]
    lines_df = spark.createDataFrame(zip(raw_lines), "line string")
    layout = infer_layout(lines_df, "abcdef", "|")

    assert list(layout.types.values()) == [
        "int",
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]
    assert classify_lines(lines_df, layout, lenient=True).drop("reject").collect() == [
        (7, 2**31, 1.0, 2.0**63, "1e3", None, "loaded"),
        (None, -1, 0.5, 1.0, " 2", None, "loaded"),
        (*[None] * 6, "rejected"),
    ]


@pytest.mark.parametrize("split_bytes", ["700", "5000", "128m"])
def test_line_ids_are_independent_of_split_size(spark, tmp_path, split_bytes):
    for file_index, name in enumerate("abc"):
        (tmp_path / name).write_text(
            "".join(f"{1000 * file_index + n}\n" for n in range(1000))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lines_df = read_text_lines(session, str(tmp_path)).filter(
        "file_name != 'b' AND line != '7'"
    )
    expected = [(n, str(n)) for n in (*range(1000), *range(2000, 3000)) if n != 7]
    assert sorted(lines_df.select("line_id", "line").coalesce(2).collect()) == expected


def test_read_text_lines_preserves_empty_and_duplicate_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"x\r\n\r\nx\r\n")
    (tmp_path / "week 1+2.csv").write_text("y")
    lines = read_text_lines(spark, str(tmp_path)).collect()
    assert len({row.line_id for row in lines}) == 4
    expected = [("a.csv", ""), ("a.csv", "x"), ("a.csv", "x"), ("week 1+2.csv", "y")]
    assert sorted(row[1:] for row in lines) == expected
