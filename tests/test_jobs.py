"""Batch jobs end to end on hand-built rows and folders."""

import os

import pytest

from coordmill import plans
from coordmill.plans.incremental import merge_signal_table, read_etl_delivery, run_etl_increment
from sample import KEYED, LINES, SIGNALS, lines_df


def _ordered_lines(path):
    """Lines of the part files under ``path`` in part-name order."""
    out = []
    for name in sorted(n for n in os.listdir(path) if n.startswith("part-")):
        with open(os.path.join(path, name), encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def _text(spark, path):
    return sorted(r.value for r in spark.read.option("recursiveFileLookup", "true").text(path)
                  .collect())


def test_etl_refuses_destination_inside_source(spark, tmp_folder):
    lines = lines_df(spark, LINES)
    with pytest.raises(ValueError):
        plans.run_etl(spark, lines, os.path.join(tmp_folder, "t"),
                      os.path.join(tmp_folder, "src", "delivery"),
                      source_dir=os.path.join(tmp_folder, "src"))


def test_transform_stage_fails_on_malformed_line_and_writes_nothing(spark, tmp_folder):
    dest = os.path.join(tmp_folder, "transform")
    ok = lines_df(spark, ["-159.24191\t74.897\t1", "8.2\t-1.2345679"])
    rows = plans.run_transform_stage(ok, dest)
    assert sorted(tuple(r) for r in rows.select("x_micro", "y_micro").collect()) == \
        [(-159241910, 74897000), (8200000, -1234567)]
    bad_dest = os.path.join(tmp_folder, "transform-bad")
    for bad in (["1\t2", "3"], ["1\t2", "NaN\t2"]):
        with pytest.raises(Exception, match="malformed extract line"):
            plans.run_transform_stage(lines_df(spark, bad), bad_dest)
        assert not os.path.exists(os.path.join(bad_dest, "_SUCCESS"))


def test_keying_job_refuses_existing_destination(spark, tmp_folder):
    lines = lines_df(spark, LINES)
    dest, rejected = os.path.join(tmp_folder, "keyed"), os.path.join(tmp_folder, "rejected")
    rows = plans.run_keying(spark, lines, dest, rejected_dest=rejected)
    assert sorted(tuple(r) for r in rows.select("x_key", "y_micro").collect()) == sorted(KEYED)
    assert _text(spark, dest) == sorted(f"{k}\t{v}" for k, v in KEYED)
    assert spark.read.parquet(rejected).count() == 3
    with pytest.raises(Exception, match="(?i)already exists"):
        plans.run_keying(spark, lines, dest)


def test_signal_job_strict_and_quarantine(spark, tmp_folder):
    dest = os.path.join(tmp_folder, "signal")
    ranked = plans.run_signal(spark, lines_df(spark, LINES), dest)
    got = sorted(tuple(r) for r in ranked.select("x_key", "y_micro", "signal").collect())
    assert got == sorted(SIGNALS)
    text = _ordered_lines(dest)
    # Part files in name order, lines in file order: ascending key text.
    assert text == [f"{k}\t{v}\t{s}" for k, v, s in sorted(SIGNALS)]
    assert [r.pos for r in ranked.orderBy("x_key").collect()] == list(range(1, 15))
    with pytest.raises(Exception, match="malformed pair line"):
        plans.run_signal(spark, lines_df(spark, LINES + ["NaN 1"]), dest).collect()
    quarantine = os.path.join(tmp_folder, "quarantine")
    ranked = plans.run_signal(spark, lines_df(spark, LINES + ["NaN 1", "1 ***"]), dest,
                              quarantine_dest=quarantine)
    assert ranked.count() == 14
    assert sorted(r.line for r in spark.read.parquet(quarantine).collect()) == ["1 ***", "NaN 1"]


def test_signal_text_order_puts_longer_keys_first(spark, tmp_folder):
    dest = os.path.join(tmp_folder, "signal")
    lines = lines_df(spark, ["9 1", "10 1", "-2147.483648 3", "0.5 2"])
    plans.run_signal(spark, lines, dest)
    keys = [line.split("\t")[0] for line in _ordered_lines(dest)]
    assert keys == sorted(keys) == ["-2147483648", "10000000", "500000", "9000000"]


def test_offsets_over_keying_output(spark, tmp_folder):
    keyed, offsets = os.path.join(tmp_folder, "keyed"), os.path.join(tmp_folder, "offsets")
    rows = plans.run_keying_then_offsets(spark, lines_df(spark, LINES), keyed, offsets)
    got = [r.byte_offset for r in rows.orderBy("line_no").collect()]
    assert got == [19 * i for i in range(17)]
    written = _text(spark, offsets)
    assert written[0].split("\t")[0] == "0" and len(written) == 17
    with pytest.raises(Exception, match="(?i)already exists"):
        plans.run_offsets(spark, keyed, offsets)


def test_label_job(spark, tmp_folder):
    lines = lines_df(spark, ["-159245029\t74896900", "\t5", "7", "a\tb\tc", " x \t−1"])
    rows = plans.run_labels(spark, lines, os.path.join(tmp_folder, "labels"))
    got = sorted(r.label for r in rows.collect())
    assert got == sorted(["pig processed output: key: -159245029  value: 74896900",
                          "found null", "found null", "pig processed output: key: a  value: b",
                          "pig processed output: key:  x   value: −1"])
    assert _text(spark, os.path.join(tmp_folder, "labels")) == got


def test_etl_increments_append_each_file_once(spark, tmp_folder):
    import datetime as dt

    rows = [("a", 1, "1 2"), ("a", 2, "3 4"), ("b", 1, "5 6"), ("b", 1, "5 6"), ("c", 1, "x")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    t0 = dt.datetime(2020, 1, 1)
    files = spark.createDataFrame([("a", t0), ("b", t0 + dt.timedelta(days=2)),
                                   ("c", t0 + dt.timedelta(days=3))],
                                  "file_name string, delivered_at timestamp")
    table, state = os.path.join(tmp_folder, "table"), os.path.join(tmp_folder, "state")
    assert run_etl_increment(spark, lines, files, table, state, cutoff=t0) == 1
    assert run_etl_increment(spark, lines, files, table, state) == 2
    assert run_etl_increment(spark, lines, files, table, state) == 0
    got = sorted(tuple(r) for r in read_etl_delivery(spark, table).collect())
    assert got == [("a", 1, 1000000, 2000000), ("a", 2, 3000000, 4000000),
                   ("b", 1, 5000000, 6000000)]


def test_signal_merge_takes_earlier_lines_and_is_idempotent(spark, tmp_folder):
    table = os.path.join(tmp_folder, "signal")
    first = spark.createDataFrame([("m", 5, "1 2"), ("m", 6, "2 3")],
                                  "file_name string, line_no long, line string")
    merge_signal_table(spark, first, table)
    late = spark.createDataFrame([("a", 9, "-1 7"), ("z", 1, "2 9"), ("z", 2, "4 4")],
                                 "file_name string, line_no long, line string")
    merged = merge_signal_table(spark, late, table)
    want = [(1000000, 7000000, 7000000000000), (2000000, 3000000, 6000000000000),
            (4000000, 4000000, 16000000000000)]
    assert sorted(tuple(r) for r in merged.select("x_key", "y_micro", "signal").collect()) == want
    again = merge_signal_table(spark, late, table)
    assert sorted(tuple(r) for r in again.select("x_key", "y_micro", "signal").collect()) == want


def test_extract_rows_are_canonical(spark):
    rows = plans.extract_rows(lines_df(spark, ["-0.0 1e7", "1.50000 0.0001", "x 1"]))
    assert sorted(tuple(r) for r in rows.select("x_text", "y_text").collect()) == \
        [("0.0", "1.0E7"), ("1.5", "1.0E-4")]


def test_labels_of_etl_rows(spark):
    etl = spark.createDataFrame([("f", 1, -159245029, 74896900)],
                                "file_name string, line_no long, x_micro int, y_micro int")
    assert plans.etl_label_rows(etl).first().label == \
        "pig processed output: key: -159245029  value: 74896900"


def test_magnitudes_of_1e9_fail_the_job(spark, tmp_folder):
    lines = lines_df(spark, LINES + ["1e9 2"])
    with pytest.raises(Exception, match="1e9"):
        plans.etl_rows(lines).collect()
    with pytest.raises(Exception, match="1e9"):
        plans.run_keying(spark, lines_df(spark, ["-999999999.9999999 1", "1 -1.5e9"]),
                         os.path.join(tmp_folder, "keyed"))
    ok = plans.etl_rows(lines_df(spark, ["999999999.999999 -999999999.999999"])).first()
    assert (ok.x_micro, ok.y_micro) == ((999999999999999 + 2 ** 31) % 2 ** 32 - 2 ** 31,
                                        (-999999999999999 + 2 ** 31) % 2 ** 32 - 2 ** 31)


def test_stopped_etl_increment_is_repeated_as_it_was(spark, tmp_folder, monkeypatch):
    import datetime as dt

    from coordmill.plans import incremental

    lines = spark.createDataFrame([("a", 1, "1 2"), ("b", 1, "5 6")],
                                  "file_name string, line_no long, line string")
    day = dt.datetime(2020, 1, 1)
    files = spark.createDataFrame([("a", day), ("b", day)], "file_name string, delivered_at timestamp")
    table, state = os.path.join(tmp_folder, "table"), os.path.join(tmp_folder, "state")
    record = incremental._record

    def stop_before_done(rows, path, batch, done):
        if done:
            raise RuntimeError("stopped")
        record(rows, path, batch, done)

    monkeypatch.setattr(incremental, "_record", stop_before_done)
    with pytest.raises(RuntimeError):
        run_etl_increment(spark, lines, files.where("file_name = 'a'"), table, state)
    monkeypatch.setattr(incremental, "_record", record)
    assert run_etl_increment(spark, lines, files, table, state) == 2
    got = sorted(tuple(r) for r in read_etl_delivery(spark, table).collect())
    assert got == [("a", 1, 1000000, 2000000), ("b", 1, 5000000, 6000000)]


def test_signal_and_label_jobs_protect_their_input(spark, tmp_folder):
    source = os.path.join(tmp_folder, "in")
    spark.createDataFrame([("1 2",)], "value string").write.text(source)
    for dest in (source, tmp_folder):
        with pytest.raises(ValueError):
            plans.run_signal(spark, lines_df(spark, LINES), dest, source_dir=source)
        with pytest.raises(ValueError):
            plans.labels.run_labels_on_folder(spark, source, dest)
    assert spark.read.text(source).count() == 1


def test_signal_job_reports_lines_that_are_no_pairs(spark, tmp_folder):
    report = os.path.join(tmp_folder, "rejected")
    plans.run_signal(spark, lines_df(spark, ["1 2", "ARC  2"]), os.path.join(tmp_folder, "out"),
                     rejected_dest=report)
    assert [r.line for r in spark.read.parquet(report).collect()] == ["ARC  2"]


def test_compacted_signal_table_keeps_every_key(spark, tmp_folder):
    from coordmill.plans.incremental import compact_signal_table

    table = os.path.join(tmp_folder, "signal")
    merge_signal_table(spark, lines_df(spark, ["1 2", "2 3"], "b"), table)
    merged = merge_signal_table(spark, lines_df(spark, ["1 9"], "a"), table)
    compact = compact_signal_table(spark, table, os.path.join(tmp_folder, "compact"))
    assert sorted(map(tuple, compact.collect())) == sorted(map(tuple, merged.collect()))


def test_key_counts_fail_on_values_out_of_range(spark):
    from coordmill import operators as ops

    with pytest.raises(Exception, match="1e9"):
        ops.heavy_keys(ops.key_points(ops.parse_points(lines_df(spark, ["1 5e9"])))).collect()
