"""URL rules, conversation repair and periodic runs on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pagewise.llm import periodic, repair, urls

RULES = [("example.org", "/", "allow"), ("Example.org", "/shop/s", "block"), ("a.example.org", "/shop/", "allow"),
         ("net", "", "block"), ("same.com", "/", "allow"), ("same.com", "/", "block"), (None, "/", "block")]


@pytest.mark.parametrize("most_trie_rules", [100, 0])
def test_url_rules(spark, most_trie_rules):
    pages = [("http://EXAMPLE.org/shop/shoes", "example.org/shop/s", "block"),
             ("http://example.org/shop", "example.org/", "allow"),
             ("http://b.a.example.org/shop/shoes", "a.example.org/shop/", "allow"),
             ("http://b.a.example.org/other?x=/shop/", "example.org/", "allow"),
             ("http://example.org", None, "default"), ("http://notexample.org/", None, "default"),
             ("//x.net#top", None, "default"), ("ftp://x.net#top", "net", "block"), ("a://same.com/", "same.com/", "block"),
             ("http://x.net.\n/", None, "default"), ("", None, "default"), (None, None, "default")]
    # Columns that are also the names of results.
    rows = spark.createDataFrame([(u, "old", k) for k, (u, _, _) in enumerate(pages + pages)],
                                 "url string, host string, end int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = urls.judge_urls(rows, rules, "default", most_trie_rules).collect()
    assert sorted((r.end, r.url, r.rule, r.verdict) for r in found) == [(k, *p) for k, p in enumerate(pages + pages)]
    assert urls.judge_urls(rows.limit(0), rules, "default", most_trie_rules).count() == 0


def repaired(spark, turns):
    rows = repair.repair_conversations(spark.createDataFrame(
        [(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, turns string")).collect()
    return {r.conv_id: r for r in rows}


def test_conversation_repair(spark):
    # Conversations made up for the test.
    rows = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 4, "user", "Two"), (2, 5, "user", "One."), (2, 6, "assistant", " \t"),
        (3, None, None, None), (4, 0, "tool", "A result."), (4, 1, "assistant", "Done.")])
    assert (rows[1].cost, rows[1].audit, rows[1].gaps, rows[1].illegal) == (0, "KKK", 0, 0)
    # Two: a new role (2) for an unfinished turn (1), with the repeated and the blank turn gone (6).
    assert (rows[2].cost, rows[2].audit, rows[2].gaps, rows[2].illegal) == (9, "KRDD", 3, 2)
    assert [tuple(t) for t in rows[2].repaired] == [("user", "One."), ("assistant", "Two")]
    assert (rows[2].blank, rows[2].duplicate, rows[2].truncated) == (1, 1, 1)
    assert (rows[3].cost, rows[3].audit, rows[3].gaps, rows[3].repaired) == (3, "D", 0, [])
    assert [tuple(t) for t in rows[4].repaired] == [("user", "A result."), ("assistant", "Done.")]


def all_repairs(roles, faults):
    """Every way to a sequence of allowed roles, as (cost, edits)."""
    def go(i, last, cost, edits, inserted):
        if i == len(roles) and last in "a":
            yield cost, edits
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        if inserted < 2:
            yield from go(i, following[-1], cost + 2, edits + "I", inserted + 1)
        if i < len(roles):
            yield from go(i + 1, last, cost + 3, edits + "D", 0)
            if faults[i] not in "bd":
                cost += faults[i] == "t"
                if roles[i] in following:
                    yield from go(i + 1, roles[i], cost, edits + "K", 0)
                yield from go(i + 1, following[-1], cost + 2, edits + "R", 0)

    return go(0, "", 0, "", 0)


def test_cheapest_repair_is_the_least_of_all():
    chance = random.Random(5)
    for _ in range(300):
        n = chance.randint(0, 5)
        roles = "".join(chance.choices("sua-", k=n))
        faults = "".join(chance.choices("...tbd", k=n))
        assert repair.cheapest_repair(roles, faults) == min(all_repairs(roles, faults)), (roles, faults)


def all_runs(words, shortest):
    """Runs by trying every period at every place."""
    n, runs = len(words), {}
    for p in range(1, n // 2 + 1):
        start = 0
        while start + p < n:
            end = start + p
            while end < n and words[end] == words[end - p]:
                end += 1
            if end - start >= max(shortest, 2 * p):
                runs.setdefault((start, end - start), p)
            start = end - p + 1
    return sorted(((s, length, p) for (s, length), p in runs.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_are_all_found():
    chance = np.random.default_rng(3)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    # Two stretches of one pattern that meet out of step hold runs of many lengths.
    cases = [fibonacci[-1], [0] * 300, ([0, 1, 2] * 40 + [0, 1]) * 2 + [0, 1, 2] * 30]
    for _ in range(150):
        words = chance.integers(0, 3, chance.integers(1, 6)).tolist()
        for _ in range(4):
            words = (words * int(chance.integers(1, 7)))[:int(chance.integers(1, 500))]
            words += chance.integers(0, 3, chance.integers(0, 3)).tolist()
        cases.append(words)
    for words in cases:
        for shortest in (2, 12):
            found = periodic.periodic_runs(np.array(words), shortest)
            assert [tuple(r) for r in found.tolist()] == all_runs(words, shortest), words


def test_collapse_repeats(spark):
    texts = ["start " + "very long " * 8 + "end", "no repeats here", "", None, " \t\n", "ja " * 30]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic.collapse_repeats(docs.union(docs)).collect()}
    assert [tuple(r) for r in rows[0].runs] == [(1, 16, 2)]
    assert [rows[k].collapsed for k in range(6)] == ["start very long end", "no repeats here", "", "", "", "ja"]
    assert [rows[k].n_words for k in range(6)] == [18, 3, 0, 0, 0, 30]
    assert periodic.collapse_repeats(docs.limit(0)).count() == 0
