"""Wrong labels are found, and the heading model learns in spite of them."""

from __future__ import annotations

import random

from pagewise.operators import labels
from pagewise.plans import queries
from pagewise.schemas import FEATURE_ROWS


def feature_rows(spark, wrong: set, count: int = 400):
    """Made-up lines: every fourth is a large bold heading; those in ``wrong`` have the other label."""
    chance, rows = random.Random(7), []
    for k in range(count):
        heading = k % 4 == 0
        size = chance.gauss(2.0 if heading else -0.3, 0.3)
        rows.append((f"line {k}", size, chance.gauss(0, 1), chance.gauss(0, 1), size, chance.gauss(0, 1),
                     int(heading), 1, 0, 1, 1, int(heading != (k in wrong))))
    return spark.createDataFrame(rows, FEATURE_ROWS)


def test_model_headings_are_precise(spark, medium_dir):
    overall = queries.heading_quality_report(spark, medium_dir).where("collection is null").first()
    # About half of the lines labelled as headings are wrong labels of body lines.
    assert overall.precision >= 0.8 and overall.recall >= 0.4
