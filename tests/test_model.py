"""Feature model, split, forest and persistence."""

from __future__ import annotations

import math

import pytest

from strata import schema
from strata.operators.enrich import derive_columns
from strata.plans import model
from strata.session import run_dir
from tests.compare import duck

NUMBERING_SQL = """
WITH m AS (SELECT * FROM sv WHERE NOT isnan(income) AND NOT isnan(purchase_amount)),
u AS (
  SELECT 'product_category' AS column_name, product_category AS value FROM m UNION ALL
  SELECT 'education', education FROM m UNION ALL
  SELECT 'income_category', income_category FROM m UNION ALL
  SELECT 'age_group', age_group FROM m
), c AS (SELECT column_name, value, count(*) AS rows FROM u GROUP BY ALL)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, rows DESC,
                                encode(value)) - 1 AS DOUBLE) AS label_index
FROM c
"""


def test_numbering_matches_sql(spark, sf_mid):
    from strata.plans import reference_sql as sql

    con = duck(sf_mid)
    con.execute("CREATE TEMP TABLE sv AS " + sql.CLEAN_PURCHASES)
    want = sorted(con.execute(NUMBERING_SQL).fetchall(), key=repr)
    got = sorted((tuple(r) for r in model.index_categories(spark, sf_mid).collect()), key=repr)
    assert got == want


def test_evaluate_rmse_matches_sql(spark, sf_mid):
    from strata.plans import reference_sql as sql

    con = duck(sf_mid)
    con.execute("CREATE TEMP TABLE sv AS " + sql.CLEAN_PURCHASES)
    q = """
    WITH m AS (SELECT * FROM sv WHERE NOT isnan(income) AND NOT isnan(purchase_amount))
    SELECT count(*), sqrt(avg(power(purchase_amount - avg_amt, 2))) FROM (
      SELECT purchase_amount, avg(purchase_amount) OVER (PARTITION BY product_category) AS avg_amt FROM m)
    """
    want = con.execute(q).fetchall()[0]
    got = model.evaluate_rmse(spark, sf_mid).first()
    assert got["rows"] == want[0] and math.isclose(got["rmse"], want[1], rel_tol=1e-9)


@pytest.mark.slow
def test_persist_and_rescore_is_exact(spark, sf_small):
    rows = model.persist_and_rescore(spark, sf_small).collect()
    assert all((r.prediction_before is None and r.prediction_after is None) or r.prediction_before == r.prediction_after
               for r in rows)
    assert len(rows) == 120
