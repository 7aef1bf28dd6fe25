"""Documents cut into sections, and labels carried over to new extractions."""

from layouts import block, line, page, pages_df, span

from pagewise.operators import labels as lb
from pagewise.operators import sections as sc

ENTRIES = "doc_id long, entry_no int, level string, text string, page_number int, y double"
PARAGRAPHS = "doc_id long, page_number int, paragraph_id int, text string, y0 double"


def test_sections_hold_every_paragraph_once_and_name_their_parents(spark):
    entries = spark.createDataFrame([
        (1, 0, "TITLE", "Book", 2, 50.0), (1, 1, "H1", "One", 2, 90.0), (1, 2, "H3", "One deep", 2, 120.0),
        (1, 3, "H2", "One b", 4, 10.0), (1, 4, "H3", "One b deep", 4, 20.0), (1, 5, "H1", "Two", 5, 10.0),
        (9, 0, "TITLE", "Not listed", 1, 10.0)], ENTRIES)
    paragraphs = spark.createDataFrame([
        (1, 1, 0, "before", 10.0), (1, 2, 0, "book", 50.0), (1, 2, 1, "one deep", 130.0),
        (1, 3, 1, "more b", 5.0), (1, 3, 0, "more a", 9.0), (1, 4, 0, "still deep", 9.9),
        (1, 5, 0, "two", None), (2, 1, 0, "no headings", 1.0)], PARAGRAPHS)
    listing = spark.createDataFrame([(1,), (2,), (3,)], "doc_id long")
    found = {(r["doc_id"], r["entry_no"]): (r["title"], r["path"], r["n_paragraphs"], r["text"])
             for r in sc.document_sections(entries, paragraphs, listing).collect()}
    assert found == {
        (1, -1): (None, [], 1, "before"),
        (1, 0): ("Book", ["Book"], 1, "book"),
        (1, 1): ("One", ["Book", "One"], 0, ""),
        (1, 2): ("One deep", ["Book", "One", "One deep"], 4, "one deep\nmore a\nmore b\nstill deep"),
        (1, 3): ("One b", ["Book", "One", "One b"], 0, ""),
        # A paragraph without a position stands at the top of its page.
        (1, 4): ("One b deep", ["Book", "One", "One b", "One b deep"], 1, "two"),
        (1, 5): ("Two", ["Book", "Two"], 0, ""),
        (2, -1): (None, [], 1, "no headings"),
        (3, -1): (None, [], 0, ""),
    }


def test_labels_follow_the_text_of_their_line(spark):
    lines = lambda *texts: [block(0, *[line(span(t, y0=100 + 20 * k)) for k, t in enumerate(texts)])]
    first = page(10, 1, 1, lines("same", "moves", "twice", "gone", " "))
    pages = pages_df(spark, [first, first, page(11, 1, 1, lines("same", "twice", "moves", "twice"), minute=5)])
    rows = [(k, at, 0, index) for k, (at, index) in enumerate([(10, 0), (10, 1), (10, 2), (10, 3), (10, 4),
                                                                (10, 9), (11, 3), (99, 0)])]
    labels = spark.createDataFrame([(k, at, 1, 1, number, index, k % 2) for k, at, number, index in rows],
                                   "label_id long, page_id long, doc_id long, page_number int, "
                                   "block_number int, line_index int, is_heading int")
    found = {r["label_id"]: (r["text"], r["status"], r["new_block_number"], r["new_line_index"])
             for r in lb.carried_labels(labels, pages).collect()}
    assert found == {
        0: ("same", "kept", 0, 0), 1: ("moves", "moved", 0, 2), 2: ("twice", "ambiguous", None, None),
        3: ("gone", "lost", None, None), 4: (None, "missing", None, None), 5: (None, "missing", None, None),
        6: ("twice", "kept", 0, 3), 7: (None, "missing", None, None)}
