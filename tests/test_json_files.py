"""Page and request files: whole ones load, broken ones are named."""

from __future__ import annotations

import json

import pytest

from pagewise.sources import json_files, tables

# Pages made up for the test, with texts that are easily damaged.
SPAN = {"text": ' "quoted"\n​\\ ', "size": 10.123456789012345, "font": "", "bbox": [0.1, 2e-9, 3, 4]}
PAGE = {"page_id": 1, "doc_id": 2, "page_number": 3, "width": 595.2755905511812, "height": 842.0,
        "extracted_at": "2026-01-02T03:04:05.678901Z",
        "blocks": [{"number": 0, "type": 1}, {"number": 1, "type": 0, "bbox": [], "lines": [{"spans": [SPAN]}]}]}


@pytest.fixture
def folder(tmp_path):
    def write(name, *lines):
        (tmp_path / name).parent.mkdir(exist_ok=True, parents=True)
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
        return str(tmp_path)

    return write


def test_page_files(spark, folder):
    line = json.dumps(PAGE, ensure_ascii=False)
    turned = json.dumps({"other": [1], **dict(reversed(PAGE.items()))})
    folder("whole.json", line, "", line)
    folder("sub/turned.json", turned)
    folder("cut.json", line, line[:len(line) // 2])
    folder("lacking.json", line, json.dumps({k: v for k, v in PAGE.items() if k != "blocks"}))
    folder("mistyped.json", json.dumps({**PAGE, "page_number": "three"}))
    path = folder("empty.json")
    pages, set_aside = json_files.read_page_files(spark, path)
    rows = pages.collect()
    assert len(rows) == 3 and len(set(map(str, rows))) == 1
    span = rows[0].blocks[1].lines[0].spans[0]
    assert span.asDict() == {**SPAN, "bbox": [0.1, 2e-9, 3.0, 4.0]}
    assert rows[0].blocks[0].lines is None and rows[0].blocks[1].bbox == []
    assert pages.selectExpr("unix_micros(extracted_at)").first()[0] == 1767323045678901
    assert {r.file.rsplit("/")[-1]: r.reason for r in set_aside.collect()} == {
        "cut.json": json_files.BROKEN, "lacking.json": "no blocks", "mistyped.json": json_files.BROKEN}
    # Page trees stay where they are read.
    assert "Exchange hashpartitioning" not in pages._jdf.queryExecution().executedPlan().toString()


def test_request_files(spark, folder):
    request = {"persona": {"role": "R"}, "job_to_be_done": {"task": "T"}, "documents": [{"filename": "a.pdf"}], "x": 1}
    folder("1.json", json.dumps(request, indent=2))
    folder("request_id=2/part-0", json.dumps(request)[:40])
    path = folder("3.json", json.dumps({"documents": []}))
    found = {r.request_id: r for r in json_files.read_request_files(spark, path).collect()}
    assert {k: r.readable for k, r in found.items()} == {1: True, 2: False, 3: True}
    assert (found[1].persona.role, found[1].job_to_be_done.task, found[1].documents[0].title) == ("R", "T", None)
    assert found[3].persona is None and found[3].documents == []


def test_small_files_are_written_by_several_tasks(spark, tmp_path):
    names = spark.range(40).selectExpr("cast(id as string) as name", "concat('text ', id) as text")
    tables.write_text_files(names, "name", str(tmp_path / "out"))
    files = list((tmp_path / "out").glob("name=*/part-*"))
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 1
