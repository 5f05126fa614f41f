"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

import os

import duckdb
import pytest

from conftest import data_dir
from cohort_text.operators import sql
from cohort_text.plans import jobs

TABLES = ("feed_lines", "user_groups", "keyword_sets", "capture_manifest")
CASES = [
    (sql.CAPTURED_LINE_COUNT, jobs.record_count),
    (sql.CLEAN_MEMBERSHIPS, jobs.load_memberships),
    (sql.CONFLICTING_MEMBERSHIPS, jobs.membership_conflicts),
    (sql.LISTED_CAPTURE_LINES, jobs.manifest_scan),
    (sql.UNMATCHED_MANIFEST_PATHS, jobs.manifest_unmatched_paths),
]


def _norm(rows):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", CASES)
def test_job_matches_sql(spark, sf, name, job):
    folder = data_dir(sf) if sf != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql.statement(name)).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert _norm(got) == _norm(expected)
