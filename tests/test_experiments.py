"""Tests for parsing and analyzing run logs and timing files. All logs, including malformed ones, are synthetic."""

from gaugeworks.jobs.timings import write_timing_table
from gaugeworks.operators import run_logs, timings
from gaugeworks.sources.raw_files import read_timing_files
from tests.support import assert_rows

LOG_SCHEMA = "log_id long, experiment_id long, code_version string, workers int, run_no int, log_text string"


def log_text(seconds="", calls="", integral=""):
    return f"WALL CLOCK Time: {seconds} seconds\n(4 ranks): integral = {integral}\nFUNC CALL COUNT: {calls}\n"


def logs(spark, rows):
    return spark.createDataFrame(
        [(index, 1, *row) for index, row in enumerate(rows)], LOG_SCHEMA
    )


def parse_timing_texts(spark, *texts):
    schema = "experiment_id long, code_version string, file_text string"
    return timings.parse_timing_files(
        spark.createDataFrame([(1, "v", text) for text in texts], schema)
    )


def test_parses_each_metric_from_first_matching_label(spark):
    cases = {
        log_text(1.5, 11, "-2e3"): (1.5, 11, -2000.0),
        log_text(1.5, 11, 2).replace("\n", "\r\n")
        + "WALL CLOCK Time: 9 seconds": (1.5, 11, 2.0),
        "note\n" * 5000 + log_text("+.5", "+7", "3."): (0.5, 7, 3.0),
        log_text("soon", 1.5, "-nan") + log_text(1, 1, 1): (None, None, None),
        log_text("5d", 2**63, "1e999"): (None, None, None),
        "WALL CLOCK Time:\n3\nwall clock time: 4\nintegral = 5": (None, None, 5.0),
        None: (None, None, None),
    }
    runs_df = run_logs.parse_run_logs(
        logs(spark, [("v", 1, 1, text) for text in cases])
    )
    expected = [(index, *metrics) for index, metrics in enumerate(cases.values())]
    assert_rows(runs_df.select("log_id", "seconds", "func_calls", "integral"), expected)


def test_timing_table_uses_min_time_and_first_run_metrics(spark, tmp_path):
    write_timing_table(logs(spark, [("earlier", 1, 1, None)]), str(tmp_path))
    rows = [
        (' "a", b', 2, 2, log_text(4, 20, 2)),
        (' "a", b', 2, 1, log_text(5, 10)),
        (' "a", b', 2, 1, log_text(6, 30, 3)),
        ("crashed", 2, 1, None),
    ]
    timing_df = write_timing_table(logs(spark, rows), str(tmp_path))
    expected = [
        (1, ' "a", b', 2, 3, 4.0, 10, None),
        (1, "crashed", 2, 1, None, None, None),
    ]
    assert_rows(timing_df, expected)
    assert_rows(
        spark.read.csv(
            str(tmp_path),
            timing_df.schema,
            header=True,
            escape='"',
            enforceSchema=False,
        ),
        expected,
    )


def test_fastest_configuration_breaks_ties_by_fewest_workers_then_version(spark):
    times = [
        ("a", 8, 2),
        ("c", 4, 2),
        ("b", 4, 2),
        ("b", 4, 3),
        ("z", 1, 9),
        ("a", 1, 0),
        ("y", 2, -1),
    ]
    runs_df = run_logs.parse_run_logs(
        logs(
            spark,
            [(version, workers, 1, log_text(time)) for version, workers, time in times],
        )
    )
    assert_rows(
        run_logs.fastest_configuration(runs_df), [(1, "b", 4, 2.0, 4, 9.0, 4.5)]
    )


def test_audit_compares_results_numerically(spark):
    results = ["7", "2.50", "-nan", "7.0", "2.5", "1"]
    runs_df = run_logs.parse_run_logs(
        logs(spark, [("v", 1, 1, log_text(integral=result)) for result in results])
    )
    assert_rows(run_logs.audit_results(runs_df), [(1, 6, 1, 2.5, 3, 0)])
    assert_rows(
        run_logs.audit_results(runs_df.filter("log_id = 2")), [(1, 1, 1, None, 0, None)]
    )


def test_parses_each_timing_file_using_its_own_header(spark):
    timing_df = parse_timing_texts(
        spark,
        "\n \r\nThreads,MinTime(s),FuncCalls\r\n1,2.5, 30\r\n\r\n2,inf\r\n,,\r\n",
        "Integrand,Note,FuncCalls,Ranks\n 4.5 ,x,failed, 3 ,extra",
        "Ranks,Threads\n5,1.5",
        "Threads,MinTime(s)\n",
        "",
    )
    assert_rows(
        timing_df.drop(*timings.VERSION_KEYS),
        [
            (1, None, 2.5, 30, None, 1),
            (2, None, None, None, None, 2),
            (None, None, None, None, None, None),
            (None, 3, None, None, 4.5, 3),
            (None, 5, None, None, None, None),
        ],
    )


def test_call_series_sorts_points_and_keeps_duplicates(spark):
    timing_df = parse_timing_texts(
        spark, "Threads,FuncCalls\n10,5\n2,9\n2,7\n3,", "Ranks,FuncCalls\n2,9"
    )
    points = [
        {"workers": workers, "func_calls": calls}
        for workers, calls in [(2, 7), (2, 9), (2, 9), (10, 5)]
    ]
    assert_rows(timings.call_series(timing_df), [(1, "v", 4, points)])
    assert_rows(
        timings.call_series_points(timing_df).drop(*timings.VERSION_KEYS),
        [(1, 2, 7, 1), (2, 2, 9, 2), (3, 10, 5, 1)],
    )


def test_speedup_and_serial_fraction_use_min_times_per_version(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Threads,MinTime(s)\n1,10\n2,6\n2,7\n4,4\n0,1\n8,0")
    (tmp_path / "b.csv").write_text("Ranks,MinTime(s)\n2,3")
    files_df = read_timing_files(
        spark, {"a": str(tmp_path / "a.csv"), "b": str(tmp_path / "b*")}
    )
    timing_df = timings.parse_timing_files(files_df)
    assert_rows(
        timings.speedups(timing_df).drop("experiment_id"),
        [
            ("a", 1, 10.0, 1.0, 1.0),
            ("a", 2, 6.0, 5 / 3, 5 / 6),
            ("a", 4, 4.0, 2.5, 0.625),
            ("b", 2, 3.0, None, None),
        ],
    )
    assert_rows(
        timings.amdahl_fits(timing_df).drop("experiment_id"),
        [("a", 3, 2.0, 8.0, 0.2), ("b", 1, None, None, None)],
    )
