import csv
import os
from pathlib import Path

from lurelog.operators.integrity import check_integrity
from lurelog.plans.import_jobs import imported, table_frames
from lurelog.sources.export import csv_path, export_tables, read_csv


def test_csv_round_trip_keeps_values(spark, data_root, scratch):
    tables = table_frames(imported(spark, os.path.join(data_root, "odd")))
    out = export_tables(spark, tables, scratch)
    counts = {r["file_name"]: r["row_count"] for r in out.collect()}
    for name, df in tables.items():
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
        back = read_csv(spark, csv_path(scratch, name), ddl)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect())), name
        assert counts[f"{name}.csv"] == df.count()


def test_each_table_is_one_csv_file(spark, scratch):
    texts = [" a ", 'say "hi"', "x,y", "two\nlines", None, "é", "back\\slash", "#1"] * 5
    rows = [(i, text) for i, text in enumerate(texts, 1)]
    tables = {"some": spark.createDataFrame(rows, "id long, text string").repartition(3), "none": spark.createDataFrame([], "id long, text string")}
    counts = {r["file_name"]: r["row_count"] for r in export_tables(spark, tables, scratch).collect()}
    assert counts == {"some.csv": len(rows), "none.csv": 0}
    for name, expected in (("some", rows), ("none", [])):
        joined = Path(csv_path(scratch, name)).read_bytes().decode()
        found = list(csv.reader(joined.splitlines(keepends=True)))
        assert found == [["id", "text"]] + [[str(i), text or ""] for i, text in expected]


def test_integrity_finds_planted_faults(spark, data_root):
    tables = table_frames(imported(spark, os.path.join(data_root, "sf0.001")))
    clean = {r["rule"]: r["violations"] for r in check_integrity(tables).collect()}
    assert len(clean) == 14 and set(clean.values()) == {0}
    faulty = dict(tables)
    faulty["loginattempt"] = tables["loginattempt"].unionByName(tables["loginattempt"].limit(1))
    faulty["session"] = tables["session"].withColumn("attacker_id", tables["session"]["attacker_id"] + 100000)
    found = {r["rule"]: r["violations"] for r in check_integrity(faulty).collect()}
    assert found["pk_loginattempt"] == 2
    assert found["fk_session_attacker"] == tables["session"].count()
