"""Labelled CSV files gathered by column name."""

from pagewise.schemas import REQUIRED_FEATURE_COLUMNS
from pagewise.sources.tables import import_labelled_csv


def test_columns_match_by_name_and_incomplete_files_are_rejected(spark, tmp_path):
    row = dict(zip(REQUIRED_FEATURE_COLUMNS, ['" a, ""b""\n"', "1.5", "2", "3", "4", "5", "1", "0", "1", "0", "3", "1"]))
    other = row | {"text": "NA", "label": "0"}
    empty = row | {"text": '""'}
    null = row | {"text": ""}

    def write(name, columns, *rows):
        lines = [",".join(columns), *(",".join(r.get(c, "x") for c in columns) for r in rows)]
        (tmp_path / name).write_text("\n".join(lines) + "\n")

    write("a.csv", REQUIRED_FEATURE_COLUMNS, row, row, null)
    write("b.csv", ["note", *REQUIRED_FEATURE_COLUMNS[::-1]], other, empty)
    write("c.csv", [c for c in REQUIRED_FEATURE_COLUMNS if c != "x0"], row)
    rows, rejected = import_labelled_csv(spark, str(tmp_path))
    assert sorted((r["text"], r["font_size"], r["page_number"], r["label"]) for r in rows.collect()) == [
        ("", 1.5, 3, 1), (' a, "b"\n', 1.5, 3, 1), (' a, "b"\n', 1.5, 3, 1), ("NA", 1.5, 3, 0)]
    [found] = rejected.collect()
    assert found["file"].endswith("c.csv") and "x0" in found["required"] and "x0" not in found["found"]
