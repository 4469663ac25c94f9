"""Customer cleaning jobs against their DuckDB statements."""

import pytest

from millrace.plans import cleaning
from tests.oracle import assert_same

CASES = [
    (cleaning.strip_columns, cleaning.STRIP_COLUMNS_SQL),
    (cleaning.normalize_phone, cleaning.NORMALIZE_PHONE_SQL),
    (cleaning.date_normalize, cleaning.DATE_NORMALIZE_SQL),
    (cleaning.customer_age, cleaning.CUSTOMER_AGE_SQL),
    (cleaning.denormalize_records, cleaning.DENORMALIZE_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)
