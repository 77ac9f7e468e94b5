"""Each job with a SQL statement of its result gives exactly the statement's rows.

The statements run in DuckDB over the same Parquet tables: the smallest scale
and a copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck, duck_rows, spark_rows
from registrum import queries as Q
from registrum.functions import  ids, text
from registrum.operators import  report
from registrum.sources import pages
ORDERED = {"preview_trials"}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_preview_matches_sql_in_order(spark, data_dir, folder_name):
    import os

    folder = os.path.join(data_dir, folder_name)
    got = spark_rows(Q.preview_trials(spark, folder))
    want = duck_rows(duck(folder), report.PREVIEW_ROWS_SQL)
    assert_same_rows(got, want, ordered=True)
