"""The command-line entry point runs a job and writes its result."""

import pyarrow.parquet as pq

from conftest import data_dir
from cohort_text.__main__ import available_jobs, main
from cohort_text.plans import jobs, storage


def test_job_names_cover_the_jobs():
    names = available_jobs()
    for name in ("affiliation", "profile_report", "decode_entities", "stream_token_reach",
                 "group_inference", "token_reach"):
        assert name in names


def test_cli_writes_result(spark, tmp_path):
    out = str(tmp_path / "ppg")
    assert main(["posts_per_group", data_dir("sf0.001"), "--out", out]) == 0
    table = pq.read_table(out).to_pylist()
    assert sum(r["n_posts"] for r in table) == spark.read.parquet(out).agg({"n_posts": "sum"}).first()[0]
    assert len(table) > 0


def test_runs_over_one_folder_share_what_they_keep(spark, tmp_path):
    """A second run replaces tables, skips dates already merged and reads no streamed line twice."""
    for job, part in (("ingest_posts", "posts"), ("incremental_reach_update", "applied_days"), ("stream_rejected_lines", "checkpoint/offsets")):
        work, out = tmp_path / job, str(tmp_path / f"{job}-result")
        kept = []
        for _ in range(2):
            assert main([job, data_dir("sf0.001"), "--out", out, "--work", str(work)]) == 0
            files = {p.name for p in (work / part).iterdir() if not p.name.startswith(".")}
            kept.append((sorted(map(str, spark.read.parquet(out).collect())), files))
        assert kept[0][0] and kept[0][0] == kept[1][0]
        assert (kept[0][1] == kept[1][1]) == (job != "ingest_posts")


def test_default_folder_depends_on_job_and_input(spark):
    a, b, c = (storage.lasting_dir(spark, job, folder) for job, folder in (("x", "/data/a"), ("x", "/data/a/"), ("x", "/data/b")))
    assert a == b != c


def test_ingest_keeps_typed_posts_and_rejects(spark, tmp_path):
    folder, base = data_dir("sf0.001"), str(tmp_path)
    found = jobs.ingest_posts(spark, folder, base)
    listed = jobs.manifest_scan(spark, folder)
    assert found.columns == ["source_file", "line_no", "post_id", "user_id", "text", "created_at", "user_lang", "is_retweet", "received_at"]
    rejected = spark.read.parquet(base + "/quarantine")
    assert found.count() > 0 and found.count() + rejected.count() == listed.count()
    assert found.join(jobs.extract_posts(spark, folder), ["source_file", "line_no", "user_id", "text"], "left_anti").isEmpty()
    assert rejected.filter("reason is null").isEmpty()
