"""Study tables at rest: versions, CSV sheets, appends, panel counts and the streamed table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from test_tiny_study import SCHEMA, T0, _change, _rows, _write

from cellcohort.plans import versions
from cellcohort.sources import versions as store
from cellcohort.sources.staging import short_lived, staged
from cellcohort.sources.tables import cell_count
from cellcohort.streaming.current import bucket_folders, read_current_rows, start_current_rows


def test_a_stop_before_the_switch_leaves_the_earlier_version(spark, tmp_path, monkeypatch):
    one, two = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    folder = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        store.read_version(spark, folder)
    first = store.publish(spark, {"a": one, "b": one}, folder)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "create_marker", stopped)
        with pytest.raises(RuntimeError):
            store.publish(spark, {"a": two, "b": two}, folder)
    tables = store.read_version(spark, folder)
    assert {name: df.first()["n"] for name, df in tables.items()} == {"a": 1, "b": 1}
    latest = store.publish(spark, {"a": two, "b": two}, folder)
    assert store.published_versions(spark, folder) == [first, latest]
    assert store.read_version(spark, folder)["b"].first()["n"] == 2 and store.read_version(spark, folder, first)["b"].first()["n"] == 1


def test_changes_between_versions(spark, tmp_path):
    rows = _rows()
    later = [r[:-2] + (T0.replace(year=2026), None) for r in _change([rows[0], rows[3]], "s01", b_cell=None)]
    later[1] = later[1][:10] + (21,) + later[1][11:]
    new = rows[7][:0] + ("s09", "p4", "u9", *rows[7][3:-2], T0.replace(year=2026), None)
    data = _write(spark, str(tmp_path / "data"), rows + later + [new])
    found = {(r["table_name"], r["key"]): (r["change"], r["changed_columns"]) for r in versions.publish_study_version(spark, data, store_dir=str(tmp_path / "s")).collect()}
    gone = {("samples", "s01"): ("removed", [])} | {("cell_counts", f"s01|{p}"): ("removed", []) for p in ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")}
    come = {("projects", "p4"): ("added", []), ("subjects", "u9"): ("added", []), ("samples", "s09"): ("added", [])}
    come |= {("cell_counts", f"s09|{p}"): ("added", []) for p in ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")}
    assert found == gone | come | {("cell_counts", "s04|b_cell"): ("changed", ["count"])}
    assert versions.publish_study_version(spark, data, "2030-01-01T00:00:00Z", str(tmp_path / "s")).isEmpty()
    everything = versions.publish_study_version(spark, data, "2000-01-01T00:00:00Z", str(tmp_path / "s"))
    assert [r["change"] for r in everything.select("change").distinct().collect()] == ["added"]


def test_core_counts_are_compared_by_sample(spark):
    table = lambda rows: spark.createDataFrame(rows, "sample_id string, population string, count long")
    old = table([("s1", "b_cell", 1), ("s1", "monocyte", None), ("s1", "nk_cell", 3), ("s2", "b_cell", 4), ("s1", "t_reg", 5), ("s4", "b_cell", 7)])
    new = table([("s1", "b_cell", 2), ("s1", "monocyte", None), ("s1", "cd8_t_cell", None), ("s3", "b_cell", 4), ("s1", "t_reg", 6), ("s4", "b_cell", 7)])
    rows = lambda df: sorted(map(tuple, df.collect()))
    found = versions.count_changes(old, new)
    assert len(rows(found)) == 6 and rows(found) == rows(versions.table_changes("cell_counts", old, new))


def test_panel_counts_join_the_stored_ones_once(spark, tmp_path):
    data = _write(spark, str(tmp_path / "data"), _change(_rows(), "s04", sex="f"))
    panel = [("s01", "treg", 5, 1), ("s01", "treg", 7, 2), ("s01", "treg", None, 2), ("s01", "Treg", 1, 1), ("s01", "b_cell", 1, 1)]
    panel += [("s04", "treg", 1, 1), ("s02", "treg", 3, 1), ("s02", "treg", None, 2), ("s03", "treg", -5, 1)]
    spark.createDataFrame(panel, "sample string, population string, count long, batch long").write.mode("overwrite").parquet(os.path.join(data, "panel_counts.parquet"))
    stored_counts = []
    for _ in range(2):
        found = {(r["sample"], r["population"]): tuple(r)[2:] for r in versions.load_panel_with_quarantine(spark, data, str(tmp_path / "s")).collect()}
        tables = store.read_version(spark, str(tmp_path / "s"))
        stored_counts.append(sorted(map(tuple, tables["cell_counts"].collect())))
        assert tables["panel_quarantine"].count() == 4
    assert found == {
        ("s01", "treg"): (3, 2, 7, "loaded", None),
        ("s01", "Treg"): (1, 1, 1, "loaded", None),
        ("s01", "b_cell"): (1, 1, 1, "rejected", "composite_key"),
        ("s04", "treg"): (1, 1, 1, "rejected", "foreign_key"),
        ("s02", "treg"): (2, 2, None, "rejected", "not_null"),
        ("s03", "treg"): (1, 1, -5, "rejected", "non_negative"),
    }
    assert stored_counts[0] == stored_counts[1] and len(stored_counts[0]) == 7 * 5 + 2


def test_streamed_table_keeps_one_row_per_sample(spark, tmp_path):
    rows, landing, table = _rows(), str(tmp_path / "landing"), str(tmp_path / "table")
    land = lambda some: spark.createDataFrame(some, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run = lambda publish=None: start_current_rows(spark.readStream.schema(SCHEMA).parquet(landing), table, str(tmp_path / "checkpoint"), publish, buckets=4).awaitTermination()
    counts = lambda: {r["sample"]: r["b_cell"] for r in read_current_rows(spark, table).collect()}
    land(rows[:5])
    run()
    assert counts() == {r[0]: r[10] for r in rows[:5]}

    newer = rows[0][:10] + (99,) + rows[0][11:17] + (T0.replace(year=2026), None)
    late = rows[1][:10] + (77,) + rows[1][11:17] + (T0, None)
    land([newer, late, rows[5], rows[5]])

    def stopped(*args):
        raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        run(stopped)
    run()
    expected = {r[0]: r[10] for r in rows[:6]} | {"s01": 99}
    assert counts() == expected
    assert sum(spark.read.parquet(path).count() for path in bucket_folders(spark, table).values()) == len(expected)


def test_small_micro_batches_leave_the_stored_buckets(spark, tmp_path):
    rows, landing, table = _rows(), str(tmp_path / "landing"), str(tmp_path / "table")
    change = lambda r, count, year: r[:10] + (count,) + r[11:17] + (T0.replace(year=year), None)
    turns = [rows[:6], [change(rows[0], 99, 2026)], [change(rows[1], 77, 2020)], [change(rows[0], 55, 2027)]]
    folders = []
    for turn in turns:
        spark.createDataFrame(turn, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_current_rows(spark.readStream.schema(SCHEMA).parquet(landing), table, str(tmp_path / "checkpoint"), buckets=4).awaitTermination()
        folders.append(bucket_folders(spark, table))
    assert folders[0] == folders[-1]
    found = read_current_rows(spark, table).collect()
    assert sorted((r["sample"], r["b_cell"]) for r in found) == sorted(({r[0]: r[10] for r in rows[:6]} | {rows[0][0]: 55}).items())


def test_waiting_rows_meet_the_stored_ones_once(spark, tmp_path, capsys):
    rows, landing, table = _rows(), str(tmp_path / "landing"), str(tmp_path / "table")
    for turn in (rows[:6], [rows[0][:7] + ("no",) + rows[0][8:17] + (T0.replace(year=2026), None)]):
        spark.createDataFrame(turn, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_current_rows(spark.readStream.schema(SCHEMA).parquet(landing), table, str(tmp_path / "checkpoint"), buckets=4).awaitTermination()
    current = read_current_rows(spark, table, F.col("response") == "yes")
    assert {r["sample"] for r in current.collect()} == {r[0] for r in rows[1:6] if r[7] == "yes"}
    current.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_staged_rows_go_with_their_block(spark):
    with short_lived(spark):
        inside = staged(spark.range(3))
        assert inside.count() == 3
    with pytest.raises(Exception):
        inside.count()
    assert staged(spark.range(3)).count() == 3


def test_panel_counts_are_dealt_by_sample_once(spark):
    panel = spark.createDataFrame([("s1", "t_reg", 5, 1), ("s1", "t_reg", 7, 2), ("s1", "b_cell", 1, 1), ("s2", "t_reg", 1, 1)], "sample string, population string, count long, batch long")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        status = versions.panel_status(panel, spark.createDataFrame([("s1",)], "sample_id string"))
        found = {(r["sample"], r["population"]): (r["n_rows"], r["count"], r["reason"]) for r in status.collect()}
        plan = status._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert found == {("s1", "t_reg"): (2, 7, None), ("s1", "b_cell"): (1, 1, "composite_key"), ("s2", "t_reg"): (1, 1, "foreign_key")}
    assert plan.count("Exchange hashpartitioning") == 2
