"""Sampling laws: exact counts, multiset containment, seeded determinism."""

from __future__ import annotations

from collections import Counter

import pytest

from pagewise import schemas
from pagewise.operators import training as tr
from pagewise.sources import tables as tb


def rows_df(spark, labels, dup=True):
    rows = []
    for i, lab in enumerate(labels):
        rows.append((f"t{i % 7}", 1.0 * (i % 5), 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 1, 1, lab))
    if dup:
        rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.FEATURE_ROWS)


def test_class_balance_counts_and_containment(spark):
    df = rows_df(spark, [1] * 6 + [0] * 15 + [None, 2])
    out = tr.class_balance(df).collect()
    labels = Counter(r.label for r in out)
    assert labels[1] == labels[0] == 7                        # 6 positives + the duplicate row
    src = Counter(tuple(r) for r in df.collect())
    got = Counter(tuple(r) for r in out)
    assert not (got - src)
    again = Counter(tuple(r) for r in tr.class_balance(df).collect())
    assert again == got


def test_class_balance_fails_without_enough_negatives(spark):
    with pytest.raises(ValueError):
        tr.class_balance(rows_df(spark, [1] * 5 + [0] * 2, dup=False))


def test_stratified_split_exact_rounding(spark):
    df = rows_df(spark, [1] * 10 + [0] * 30, dup=False)
    out = tr.stratified_split(df).collect()
    val = Counter(r.label for r in out if r.split == "validation")
    # 0.15 * 10 = 1.5 and 0.15 * 30 = 4.5 both round half away from zero
    assert val == {1: 2, 0: 5}
    assert len(out) == 40
    again = sorted(tuple(r) for r in tr.stratified_split(df).collect())
    assert again == sorted(tuple(r) for r in out)


def test_shuffle_is_a_seeded_permutation(spark):
    df = rows_df(spark, [1, 0] * 20)
    out = tr.shuffled(df).collect()
    assert sorted(r.position for r in out) == list(range(41))
    assert Counter(tuple(r)[1:] for r in out) == Counter(tuple(r) for r in df.collect())
    assert [tuple(r) for r in sorted(out)] == [tuple(r) for r in sorted(tr.shuffled(df).collect())]
    other = [tuple(r)[1:] for r in sorted(tr.shuffled(df, seed=7).collect())]
    assert other != [tuple(r)[1:] for r in sorted(out)]


def test_missing_required_column_names_required_and_found(spark):
    df = rows_df(spark, [1, 0]).drop("x0")
    with pytest.raises(ValueError) as err:
        tr.validated_rows(df)
    assert "required" in str(err.value) and "found" in str(err.value) and "x0" in str(err.value)


def test_feature_csv_round_trip(spark, tmp_path):
    # texts made up for the test: commas, quotes, a newline, a zero-width space, accents
    texts = ['plain', 'a, b', 'say "hi"', 'two\nlines', '\u200b', 'café – ünïcode', ' padded ']
    rows = [(i, t, 1.5, -0.5, 0.0, 1.0, 2.0, 1, 0, 1, 1, 12.5, 3, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, font_size double, x0 double, "
                               "distance_above double, line_height double, line_len double, bold int, "
                               "first_caps int, all_caps int, is_ending_with_fullstop int, "
                               "distance_from_top double, page_number int, label int")
    out = str(tmp_path / "csv")
    tb.write_feature_csv(df, out)
    back = tb.read_feature_csv(spark, out).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
