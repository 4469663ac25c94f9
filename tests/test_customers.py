"""Repeated registrations, cohorts and the audit of loaded tables."""

import random

import duckdb
import pytest

from millrace.operators.identity import shared_value_groups
from millrace.plans import audit, customers
from millrace.sources.tables import STORE_TABLES
from tests.oracle import assert_same

CASES = [
    (customers.customer_identities, customers.CUSTOMER_IDENTITIES_SQL),
    (customers.customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


def groups(spark, rows):
    found = shared_value_groups(spark.createDataFrame(rows, "id bigint, contact string"), "id", "contact").collect()
    assert len({r.id for r in found}) == len(found)
    return {r.id: r.root for r in found}


def test_a_long_chain_is_one_group(spark):
    order = random.Random(4).sample(range(1, 61), 60)
    chain = [(k, f"link {i + d}") for i, k in enumerate(order) for d in (0, 1)]
    assert groups(spark, chain + chain[:5] + [(90, "own"), (91, None), (None, "link 3")]) == dict.fromkeys(range(1, 61), 1)
    assert groups(spark, [(1, "a"), (2, None), (3, None)]) == {}


def test_contacts_are_compared_in_one_notation(spark):
    # Contact details made up for this test.
    rows = [
        (5, " Ann@Shop.example", None), (7, "ann@shop.example ", "555-010-0001"), (9, "", "+15550100001 "),
        (2, "", ""), (3, None, " "), (4, "  ", None),
    ]
    table = spark.createDataFrame(rows, "customer_id bigint, customer_email string, customer_phone string")
    found = {tuple(r) for r in customers.people(table).collect()}
    assert found == {(5, 5, 3), (7, 5, 3), (9, 5, 3), (2, 2, 1), (3, 3, 1), (4, 4, 1)}


def test_a_customer_counts_once_a_month(spark):
    rows = [(1, "2023-11-02"), (1, "2023-11-09"), (1, "2024-02-01"), (2, "2023-11-30"), (3, "2024-02-01"), (None, "2023-01-01")]
    found = customers.cohort_activity(spark.createDataFrame(rows, "order_customer_id bigint, order_date string")).collect()
    assert {tuple(r) for r in found} == {("2023-11", 0, 2, 2, 1.0), ("2023-11", 3, 1, 2, 0.5), ("2024-02", 0, 1, 1, 1.0)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_audit_counts_each_column(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in audit.store_audit(spark, base).collect()}
    expected = {}
    for table in STORE_TABLES:
        source = f"'{base}/{table}.parquet'"
        for column, kind, *_ in duckdb.sql(f"DESCRIBE SELECT * FROM {source}").fetchall():
            blank = f"COUNT(*) FILTER (trim({column}) = '')" if kind == "VARCHAR" else "NULL"
            to = audit.REFERENCES.get((table, column))
            lost = f"COUNT({column}) FILTER ({column} NOT IN (SELECT {to[1]} FROM '{base}/{to[0]}.parquet'))" if to else "NULL"
            sql = f"SELECT COUNT(*), COUNT(*) - COUNT({column}), {blank}, COUNT(DISTINCT {column}), {lost} FROM {source}"
            expected[table, column] = duckdb.sql(sql).fetchall()[0]
    assert found == expected


def test_audit_of_odd_values(spark):
    parts = spark.createDataFrame([(1.5, " "), (float("nan"), "A"), (float("nan"), "a"), (-0.0, "a"), (0.0, None)], "size double, name string")
    empty = spark.createDataFrame([], "part string")
    found = {tuple(r) for r in audit.audit_tables({"parts": parts, "uses": empty}, {("parts", "name"): ("uses", "part")}).collect()}
    assert found == {("parts", "size", 5, 0, None, 3, None), ("parts", "name", 5, 1, 1, 3, 4), ("uses", "part", 0, 0, 0, 0, None)}


def test_audit_spreads_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 100)
    rows = spark.range(1000).selectExpr("id", "if(id % 2 = 0, null, id % 10) AS part").coalesce(1)
    assert audit._dealt(rows).rdd.getNumPartitions() == 10
    parts = spark.createDataFrame([(1,), (3,)], "key bigint")
    found = audit.audit_tables({"rows": rows, "parts": parts}, {("rows", "part"): ("parts", "key")})
    assert {tuple(r) for r in found.collect()} == {
        ("rows", "id", 1000, 0, None, 1000, None), ("rows", "part", 1000, 500, None, 5, 300),
        ("parts", "key", 2, 0, None, 2, None),
    }
