"""Every job with a DuckDB statement returns exactly the rows the statement returns.

Run on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.  Message jobs also run on sf0.1, whose topic holds every kind
of undecodable message.
"""

from __future__ import annotations

import os

import pytest

from presswire.plans import articles, io, messages, predictions, streams, terms
from tests.conftest import data_root
from tests.oracle import assert_same

MODULES = [articles, messages, predictions, io, streams, terms]


def _cases():
    for module in MODULES:
        folders = ["sf0.01", "odd"] + (["sf0.1"] if module is messages else [])
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(module, job):
                    for folder in folders:
                        yield pytest.param(module, job, getattr(module, name), folder, id=f"{job}-{folder}")


@pytest.mark.parametrize("module,job,sql,folder_name", list(_cases()))
def test_job_matches_sql(spark, module, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same(getattr(module, job)(spark, folder), folder, sql)
