"""Producer, lake-scan, flow and refresh jobs against their reference SQL."""

import pytest

from quotelake.plans import flows, flows_sql, ingestion, ingestion_sql
from tests.compare import diff_rows
from tests.conftest import duck_for, tables_dir

FOLDERS = ("sf0.001", "odd")

CASES = [(ingestion, name, sql, False) for name, sql in ingestion_sql.REFERENCE_SQL.items()] + [
    (flows, name, sql, name in flows_sql.ORDERED) for name, sql in flows_sql.REFERENCE_SQL.items()
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,name,sql,ordered", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, module, name, sql, ordered, folder):
    where = tables_dir(folder)
    df = getattr(module, name)(spark, where)
    actual = [tuple(r) for r in df.collect()]
    con = duck_for(where)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    problems = diff_rows(actual, expected, ordered=ordered)
    assert not problems, problems
