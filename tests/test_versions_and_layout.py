"""Merged records against SQL, and field types of made-up records."""

from compare import assert_same

from fitforge.plans import golden_records
from fitforge.plans.record_layout import layout_changes, types_in


def test_golden_records(spark, dataset):
    folder, con = dataset
    assert_same(golden_records.exercise_golden_records(spark, folder), con, golden_records.GOLDEN_SQL)


def test_field_types(spark):
    text = '{"a": {"b": [1, null, {"c": true}], "B": 2.5}, "d": [], "e": null, "f": [[""]]}'
    want = {("a", "object"), ("a.b", "array"), ("a.b[]", "number"), ("a.b[]", "null"), ("a.b[]", "object"), ("a.b[].c", "boolean"), ("a.B", "number"),
            ("d", "array"), ("e", "null"), ("f", "array"), ("f[]", "array"), ("f[][]", "string")}
    assert types_in(text) == want and types_in("{") == {("", "invalid")} and types_in("{}") == set()
    rows = [(1, text), (1, '{"e": 1}'), (2, '{"e": null}'), (3, '{"e": null}'), (None, '{"e": 1}'), (1, None), (4, '{"a": ')]
    listing = spark.sql("SELECT id AS file_id, 'x' AS file_path, make_timestamp(2025, 1, id, 0, 0, 0) AS modified_at FROM VALUES (1), (2), (2) AS t(id)")
    out = {(r.field, r.type): r for r in layout_changes(spark.createDataFrame(rows, "file_id long, text string"), "text", listing).collect()}
    assert out.keys() == want | {("e", "number"), ("", "invalid")}
    seen = out["e", "null"]
    assert (seen.records, seen.first_seen.day, seen.last_seen.day) == (3, 1, 2)
    assert (out["e", "number"].records, out["", "invalid"].first_seen) == (2, None)
