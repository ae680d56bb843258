import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.contamination import PassageFinder, drop_contaminated, find_benchmark_passages, merged, normal_words

TEXTS = st.lists(st.sampled_from("a b c".split()), max_size=30).map(" ".join)


def brute_force(text, items, size):
    words = normal_words(text)
    hit, found = set(), set()
    for index, item in enumerate(items):
        own = normal_words(item)
        n = min(size, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(index)
    return hit, found


@settings(max_examples=400, deadline=None)
@given(TEXTS, st.lists(TEXTS, max_size=4), st.integers(1, 6))
def test_hits_equal_brute_force(text, items, size):
    finder = PassageFinder(list(enumerate(items)), size)
    ranges, found = finder.scan(normal_words(text))
    hit = {i for start, end in merged(ranges) for i in range(start, end)}
    assert (hit, {finder.items[i][0] for i in found}) == brute_force(text, items, size)


def test_words():
    text = "The CAT's\x00 Émile_2 — x"
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert [w.decode() for w in normal_words(text)] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_positions_and_odd_rows(spark):
    question = "What is the é capital of the far land of Oz today my friend?"
    benchmark = spark.createDataFrame([(4, question), (10, "Yes"), (None, "no way"), (5, None), (6, "?!")], "item_id long, text string")
    rows = [(1, f"É… «ab» {question.upper().replace('É', 'é')} end"), (2, None), (3, "oh YES, no way"), (None, "yes"), (3, "oh YES, no way"), (7, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_hit")
    for part_chars in (64_000_000, 5):
        got = find_benchmark_passages(docs, benchmark, part_chars=part_chars).collect()
        assert [(r["doc_id"], r["n_hit"], r["item_ids"]) for r in got] == [
            (1, 14, [4]), (2, 0, []), (3, 3, [10]), (None, 1, [10]), (3, 3, [10]), (7, 0, [])
        ]
    text, place = rows[0][1], got[0]["passages"][0]
    assert text[place["start"] : place["end"]].startswith("WHAT IS") and text[place["start"] : place["end"]].endswith("FRIEND")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [2, 7]
    repeated = spark.createDataFrame([(1, "yes"), (1, "clean"), (None, "clean")], "doc_id long, text string")
    assert [tuple(r) for r in drop_contaminated(repeated, benchmark).collect()] == [(1, "clean"), (None, "clean")]
    assert find_benchmark_passages(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
