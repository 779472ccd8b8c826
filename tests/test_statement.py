import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, odd_dir, sf_dir
from threadmill.plans import costing, marts, statement
from threadmill.sources.tables import Tables


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, where):
    d = odd_dir() if where == "odd" else sf_dir(where)
    job, sql = statement.monthly_cost_statement_job, statement.MONTHLY_COST_STATEMENT_SQL
    assert assert_matches_sql(job(spark, d), sql, d) > 0


def test_total_is_that_of_the_sources(spark):
    t = Tables(spark, sf_dir())
    sources = [costing.material_actuals_job(spark, sf_dir()), marts.ledger_costs(t.gl_entries),
               statement.manufacturing_pay(t.payroll, t.org)]
    booked = sum(float(df.agg(F.sum("amount")).first()[0]) for df in sources)
    stated = statement.monthly_cost_statement_job(spark, sf_dir()).agg(F.sum("amount")).first()[0]
    assert stated == pytest.approx(booked)
