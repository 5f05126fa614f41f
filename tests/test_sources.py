"""Reading the capture files that a manifest lists."""

from cohort_text.plans import jobs


def read(spark, folder, files, listed, **options):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    spark.createDataFrame([(x,) for x in listed], "path string").write.parquet(str(folder / "capture_manifest.parquet"))
    return jobs.read_capture_files(spark, str(folder), **options)


def test_listed_files_are_read_by_their_exact_names(spark, tmp_path):
    # Made-up capture files for the test.
    odd = ["day 1/a[1].jsonl", "day 1/a1.jsonl", "b*.jsonl", "bc.jsonl", "{x,y}.jsonl", "x.jsonl", "q?.jsonl", "p+q%20r.jsonl", "Ä#.jsonl", "back\\slash.jsonl"]
    files = {name: f'{{"text":"{i}"}}\r\n\nlast\rof all' for i, name in enumerate(odd)} | {"unlisted.jsonl": "skip\n", "empty.jsonl": ""}
    listed = [f"  {odd[0]}\r", odd[0], "", "  \t", None, *(x for x in odd if x not in ("day 1/a1.jsonl", "bc.jsonl", "x.jsonl")), "empty.jsonl", "gone.jsonl", "gone*.jsonl", "Q?.jsonl"]
    rows = read(spark, tmp_path, files, listed, report_dir=str(tmp_path / "report")).collect()
    expected = {(name, n, line) for i, name in enumerate(odd) if name in listed for n, line in enumerate([f'{{"text":"{i}"}}', "", "last", "of all"], 1)}
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert {r.path for r in spark.read.parquet(str(tmp_path / "report")).collect()} == {"gone.jsonl", "gone*.jsonl", "Q?.jsonl"}


def test_manifest_without_files(spark, tmp_path):
    assert read(spark, tmp_path, {"a.jsonl": "x"}, ["", "gone"]).collect() == []


def test_line_numbers_across_splits(spark, tmp_path):
    # Made-up capture file, large enough to be read as several splits.
    lines = [f'{{"n":{i}}}' for i in range(1, 40001)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read(spark, tmp_path, {"big.jsonl": "\n".join(lines) + "\n"}, ["big.jsonl"]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.value) for r in rows) == [(i, lines[i - 1]) for i in range(1, 40001)]
