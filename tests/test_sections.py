"""As-of section titles against a brute-force search over all headings."""

from __future__ import annotations

import random

from pagewise.operators import sections as sc


def brute(paras, heads):
    out = {}
    for d, doc, p, pid, y in paras:
        cands = [h for h in heads if h[0] == d and (h[1], h[2]) < (p, y)]
        if cands:
            best = max(cands, key=lambda h: (h[1], h[2], h[3]))
            out[(d, p, pid)] = best[4]
        elif any(h[0] == d for h in heads):
            out[(d, p, pid)] = f"Content from {doc} - Page {p}"
        else:
            out[(d, p, pid)] = f"Content from {doc}"
    return out


def test_section_titles_random(spark):
    rnd = random.Random(11)
    paras, heads = [], []
    for d in range(5):
        for p in range(1, 8):
            for pid in range(rnd.randint(0, 3)):
                paras.append((d, f"doc{d}.pdf", p, pid, float(rnd.choice([50, 100, 150, 200]))))
            if d != 4:  # document 4 has no headings at all
                for g in range(rnd.randint(0, 2)):
                    heads.append((d, p, float(rnd.choice([50, 100, 150])), g, f"H{d}-{p}-{g}"))
    pdf = spark.createDataFrame(
        paras, "doc_id long, document string, page_number int, paragraph_id int, y0 double")
    hdf = spark.createDataFrame(
        heads, "doc_id long, page_number int, position_from_top double, group_no int, text string")
    got = {(r.doc_id, r.page_number, r.paragraph_id): r.section_title
           for r in sc.section_titles(pdf, hdf).collect()}
    assert got == brute(paras, heads)
