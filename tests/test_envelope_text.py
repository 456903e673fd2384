"""Envelopes read as text: any split size gives the same records, and damage costs only the damaged record."""

import json

import pytest

from fitforge.sources.envelope_text import recover_envelopes
from fitforge.sources.exercises import RECORD_COLUMNS

# made-up records whose texts look like structure
TEXTS = ["plain", "ends with {", 'a {"b": [1]}, {"id": "x"}', "}]}", '"exercises":[', "back\\slash\\", "line\nbreak　é🙂", "", None, "{", '{"', '{",', "[{"]


def made_up(i):
    text = lambda k: TEXTS[(i * 7 + k) % len(TEXTS)]
    steps = [text(k) for k in range(i % 5)]
    lists = {"primaryMuscles": steps, "secondaryMuscles": None, "instructions": steps * (1 + 40 * (i % 29 == 0)), "images": []}
    return {"id": f"id {i}", "name": text(1), "level": text(2), "category": text(3), "equipment": text(4), **lists, "force": text(5), "mechanic": text(6)}


@pytest.mark.parametrize("split_bytes", [700, 5_000, 128 << 20])
def test_records_of_whole_and_broken_files(spark, tmp_path, split_bytes):
    records = [made_up(i) for i in range(200)]
    document = lambda rows, **style: json.dumps({"metadata": {"source": "s {", "url": None}, "exercises": rows}, **style)
    whole = document(records, ensure_ascii=False, separators=(",", ":"))
    cut = whole.index('"id":"id 120"') + 30
    damaged = document(records[:9]).replace('"id": "id 4"', '"id": oops')
    files = {"whole": whole, "spaced": document(records[:50], indent=1), "broken": whole[:cut], "damaged": damaged}
    files |= {"none": document([]), "null": '{"metadata":null,"exercises":[{"id":"a"}]}', "header": whole[:30]}
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / f"{name}.json").write_text(text, encoding="utf-8")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(split_bytes))
    try:
        rows = recover_envelopes(spark, str(tmp_path / "in"), str(tmp_path / "quarantine")).collect()
    finally:
        spark.conf.set(setting, before)
    found = {}
    for r in rows:
        found.setdefault(r.file_path.split("/")[-1][:-5], {})[r.place] = r
    assert {name: (len(r), {x.complete for x in r.values()}) for name, r in found.items()} == {
        "whole": (200, {True}), "spaced": (50, {True}), "broken": (120, {False}), "damaged": (8, {False}), "null": (1, {True}),
    }
    for name in ("whole", "spaced", "broken", "damaged"):
        for place, r in found[name].items():
            assert {c: r[c] for c in RECORD_COLUMNS} == records[place], (name, place)
    rest = {r.file_path.split("/")[-1][:-5]: r for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert rest.keys() == {"broken", "damaged", "header"}
    assert (rest["broken"].place, rest["damaged"].place, rest["header"].place) == (120, 4, -1)
    assert whole[:cut].endswith(rest["broken"].text) and rest["broken"].text.startswith('{"id":"id 120"') and rest["header"].text == whole[:30]


def test_record_texts_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(json.dumps({"metadata": None, "exercises": [made_up(i) for i in range(9)]}))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        rows = recover_envelopes(spark, str(tmp_path / "in"), str(tmp_path / "quarantine"))
        rows.explain()
        assert rows.count() == 9
    finally:
        spark.conf.set(setting, before)
    assert "SortMergeJoin" not in capsys.readouterr().out
