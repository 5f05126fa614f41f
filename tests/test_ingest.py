"""Line validation and post extraction on hand-written lines."""

import datetime as dt

from pyspark.sql import functions as F
from cohort_text.operators import ingest as I

U = '"user":{"id_str":"1"}'
# Made-up feed lines for the test, including deliberately broken ones.
CASES = [
    ('{"id_str":"9","text":"hi",%s}' % U, None, "1", "hi"),
    ('{"text":"hi",%s}' % U, None, "1", "hi"),
    ('{"text":"",%s}' % U, None, "1", ""),
    ('{"text":"RT x",%s,"retweeted_status":{"text":"x","user":{"id_str":"2"}}}' % U, None, "1", "RT x"),
    ('{"limit":{"track":5}}', "control", None, None),
    ('{"delete":{"status":{"id_str":"9"}}}', "control", None, None),
    ("", "invalid_json", None, None),
    ('{"text":"hi",%s,"x":' % U, "invalid_json", None, None),
    ("{'text':'hi'}", "invalid_json", None, None),
    ('{"text":"hi",%s} junk' % U, "invalid_json", None, None),
    ('{"text":"hi",%s}{"text":"b"}' % U, "invalid_json", None, None),
    ('{"text":"a","text":"b",%s}' % U, None, "1", "b"),
    ('{"text":"a","x":NaN,%s}' % U, None, "1", "a"),
    ('{"text":"NaN Infinity","x":-Infinity,%s}' % U, None, "1", "NaN Infinity"),
    ('{"text":NaN,%s}' % U, "missing_fields", None, None),
    ('{"text":"a","x":-NaN,%s}' % U, "invalid_json", None, None),
    ('{"id_str":"9"}', "missing_fields", None, None),
    ('{"text":"hi"}', "missing_fields", None, None),
    ('{"text":null,%s}' % U, "missing_fields", None, None),
    ('{"text":{"k":1},%s}' % U, "missing_fields", None, None),
    ('{"text":"hi","user":{"id_str":1}}', "missing_fields", None, None),
    ("5", "not_object", None, None),
    ("null", "not_object", None, None),
    ("[]", "not_object", None, None),
    ('"text"', "not_object", None, None),
    ("NaN", "not_object", None, None),
    ("   ", "invalid_json", None, None),
    (' \t{"text":"pad",%s}\r\n' % U, None, "1", "pad"),
    ('{"text":"tab\there",%s}' % U, "invalid_json", None, None),
    ('{"warning":{"code":"X"}}', "control", None, None),
]


def _lines(spark, values):
    rows = [("f", i + 1, dt.datetime(2016, 2, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, received_at timestamp, value string")


def test_classification(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    got = {r.line_no: (r.reason, r.user_id, r.text)
           for r in I.classified_lines(lines).collect()}
    for i, (value, reason, uid, text) in enumerate(CASES):
        assert got[i + 1] == (reason, uid, text), value


def test_valid_and_post_messages(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    valid = {r.line_no for r in I.valid_json_lines(lines).collect()}
    expected_valid = {i + 1 for i, c in enumerate(CASES) if c[1] != "invalid_json"}
    assert valid == expected_valid
    kept = {r.line_no for r in I.post_messages(lines).collect()}
    assert kept == {i + 1 for i, c in enumerate(CASES) if c[1] in (None, "missing_fields")}


def test_posts_and_rejects_partition_the_lines(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    posts = I.extract_posts(lines)
    rejected = I.rejected_lines(lines)
    assert posts.count() + rejected.count() == len(CASES)
    assert posts.join(rejected, ["source_file", "line_no"]).count() == 0


def test_created_at_parsing(spark):
    df = spark.createDataFrame([("Mon Feb 01 07:12:45 +0000 2016",), ("Mon Feb 01 07:12:45 +0200 2016",),
                                ("2016-02-01",), (None,)], "s string")
    got = [r[0] for r in df.select(I.parse_created_at(F.col("s"))).collect()]
    assert got == [dt.datetime(2016, 2, 1, 7, 12, 45), dt.datetime(2016, 2, 1, 5, 12, 45), None, None]


def test_one_parse_per_line(spark):
    lines = _lines(spark, ['{"text":"hi",%s}' % U])
    plan = I.extract_posts(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(concat([, value") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_purge_catches_escaped_delete_keys(spark):
    from cohort_text.operators import social as SO
    # Made-up feed lines for the test; the second names post 9 with an escaped key.
    values = ['{"id_str":"9","text":"a",%s}' % U, '{"d\\u0065lete":{"status":{"id_str":"9"}}}',
              '{"id_str":"8","text":"b",%s}' % U, '{"delete":{"status":{"id_str":"404"}}}',
              '{"text":"no id",%s}' % U]
    lines = _lines(spark, values)
    posts = I.classified_lines(lines).filter("is_post").select(
        "source_file", "line_no", "post_id", "user_id", "text")
    kept = SO.purge_deleted(posts, I.deleted_post_ids(lines))
    assert sorted(r.line_no for r in kept.collect()) == [3, 5]
