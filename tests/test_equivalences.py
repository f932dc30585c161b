"""Cross-checks between queries, and metrics against independent computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.ml.metrics import weighted_f1
from kestrel.operators import pageviews as ops
from kestrel.sources.tables import load_table
from tests.conftest import rows


def test_single_winner_is_among_the_ties(spark, sf001):
    kept = ops.content_pages(load_table(spark, sf001, "pagecounts"), "exact")
    winners = set(rows(ops.top_page(kept).select("hour", "title", "views")))
    ties = set(rows(ops.top_pages_with_ties(kept)))
    assert winners and winners <= ties


# Weighted F1 of "the word is the greatest channel's colour name" written out in SQL.
RULE_F1_SQL = """
WITH scored AS (
    SELECT word AS actual,
           CASE WHEN R >= G AND R >= B THEN 'red' WHEN G >= B THEN 'green' ELSE 'blue' END AS predicted
    FROM colour_samples
),
labels AS (SELECT DISTINCT actual AS label FROM scored),
per_label AS (
    SELECT l.label,
           (SELECT count(*) FROM scored WHERE actual = l.label) AS support,
           (SELECT count(*) FROM scored WHERE actual = l.label AND predicted = l.label) AS tp,
           (SELECT count(*) FROM scored WHERE predicted = l.label) AS predicted_n
    FROM labels l
)
SELECT sum(support * CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted_n) END) / sum(support) FROM per_label
"""


def test_weighted_f1_matches_its_definition(spark, sf001, duck_sf001):
    samples = load_table(spark, sf001, "colour_samples")
    rule = F.when((F.col("R") >= F.col("G")) & (F.col("R") >= F.col("B")), "red").when(
        F.col("G") >= F.col("B"), "green").otherwise("blue")
    words = sorted(r[0] for r in samples.select("word").distinct().collect())
    index = F.create_map(*[x for i, w in enumerate(words) for x in (F.lit(w), F.lit(float(i)))])
    scored = samples.select(
        F.element_at(index, F.col("word")).alias("label"),
        F.coalesce(F.try_element_at(index, rule), F.lit(-1.0)).alias("prediction"),
    )
    expected = duck_sf001.execute(RULE_F1_SQL).fetchone()[0]
    assert weighted_f1(scored) == pytest.approx(expected, rel=1e-9)
