"""Boilerplate lines, quality rules and URL lists: DataFrame operators against hand-worked or brute-force results."""

import re
from collections import Counter
from datetime import datetime

from tillroll.llm.quality_rules import judge_quality
from tillroll.llm.site_lines import drop_boilerplate_lines
from tillroll.llm.url_lists import judge_urls, list_intervals


def test_boilerplate_is_judged_by_site(spark):
    rows = [(i, f"own {i}\n All Rights reserved. \n\nshared", "a") for i in range(6)] + [(i, "shared\nonly", "b") for i in (10, 11)]
    rows += [(20, None, "a"), (21, "ALL RIGHTS RESERVED.", "a"), (22, "shared", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "99L AS n_chars", "1 AS lines", "2 AS line_site")
    got = drop_boilerplate_lines(docs, max_share=0.5, min_pages=3)
    assert got.columns == [*docs.columns, "n_dropped_lines"]
    texts = {r["doc_id"]: (r["text"], r["n_chars"], r["n_dropped_lines"]) for r in got.collect()}
    assert texts[2] == ("own 2\n", 6, 2) and texts[10] == ("shared\nonly", 11, 0)
    assert texts[20] == (None, None, 0) and texts[21] == ("", 0, 1) and texts[22] == ("shared", 6, 0)
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_brute_force(spark, prose):
    texts = [prose(60, 3), prose(200, 4), prose(300), "x " * 30, "a b c d e f\n" * 4, None, "", "\n \n\x0b", "é#*$ |<>&% x\x1cy a", "word " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'s' AS source", "1 AS n_words")
    for row in judge_quality(docs).collect():
        expected = measured(texts[row["doc_id"]])
        assert tuple(row)[1:6] == expected
        assert row["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
    assert judge_quality(docs.limit(0)).count() == 0


def test_documents_of_shared_lines_are_rejected(spark, prose):
    notice = prose(30)
    rows = [(i, f"{notice}\n{prose(60) if i else 'short'}", "a") for i in range(20)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"] for r in got if not r["kept"]} == {0} and all(r["n_shared_words"] == 30 for r in got)


def day(month, number):
    return datetime(2024, month, number)


def test_urls_are_judged_by_the_list_of_their_day(spark):
    changes = spark.createDataFrame([
        ("spam", "*.Bad.com", day(1, 10), True), ("spam", "bad.com", day(3, 5), False), ("spam", "bad.com", day(6, 1), True),
        ("adult", "http://ok.org/Private/", day(2, 1), True), ("spam", None, day(1, 1), True), ("spam", "x.com", None, True),
        ("spam", "both.com", day(1, 1), True), ("spam", "both.com", day(1, 1), False),
    ], "list_name string, pattern string, changed_at timestamp, listed boolean")
    assert list_intervals(changes).count() == 3
    cases = [
        ("http://www.bad.com/a?b", day(1, 9), []), ("http://www.bad.com/a?b", day(1, 10), ["spam: bad.com"]),
        ("HTTPS://u@BAD.com:80", day(3, 4), ["spam: bad.com"]), ("http://bad.com", day(3, 5), []), ("http://bad.com", day(8, 1), ["spam: bad.com"]),
        ("http://notbad.com/bad.com", day(8, 1), []), ("http://ok.org/Private/x/y.html#z", day(5, 5), ["adult: ok.org/Private"]),
        ("http://ok.org/private", day(5, 5), []), ("http://a.ok.org/Private", day(5, 5), []), ("http://both.com", day(5, 5), []),
        (None, day(5, 5), []), ("http://bad.com", None, []), ("no url", day(5, 5), []), ("", day(5, 5), []),
        ("http://bad.com", day(8, 1), ["spam: bad.com"]),
    ]
    captures = spark.createDataFrame([(i, url, at, "x", "y") for i, (url, at, _) in enumerate(cases)],
                                     "page_id long, url string, fetched_at timestamp, blocked string, pattern string")
    got = {r["page_id"]: r for r in judge_urls(captures, changes).collect()}
    assert {i: got[i]["blocked_by"] for i in got} == {i: found for i, (_, _, found) in enumerate(cases)}
    assert all(r["blocked"] == bool(r["blocked_by"]) and r["pattern"] == "y" for r in got.values())
    assert judge_urls(captures.limit(0), changes).count() == 0 and judge_urls(captures, changes.limit(0)).filter("blocked").count() == 0
