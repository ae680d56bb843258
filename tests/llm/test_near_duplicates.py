import random

import numpy as np
import pytest

from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import (
    SIGNATURE, Shingler, _candidate_clusters, drop_near_duplicates, fewest_equal, near_duplicate_groups, sketch, survivors,
)


def groups_by_brute_force(rows, size, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()

    sets, group = {i: shingles(text) for i, text in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def near_copies(prose):
    """Families of texts with a few words changed, strangers, exact copies and short texts."""
    chance, rows = random.Random(3), []
    for family, size in enumerate((60, 25, 2, 2, 1, 1, 1)):
        words = prose(80).split()
        for _ in range(size):
            copy = [f"new{chance.random()}" if chance.random() < 0.05 else w for w in words]
            rows.append(" ".join(copy))
    rows += [rows[0]] * 30 + ["", None, "one", "ONE", "one two", "\x0b\x0c", "é É"]
    chance.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("limits", [{}, {"block_docs": 20, "anchors": 2}])
def test_groups_equal_brute_force(spark, prose, limits):
    rows = near_copies(prose)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS component_id", "2 AS n_shingles")
    got = near_duplicate_groups(docs, shingle_words=2, percent=80, **limits).collect()
    assert len(got) == len(rows)
    assert set(map(tuple, got)) == groups_by_brute_force(rows, 2, 80)


def test_dropping_keeps_one_of_each_group(spark, prose):
    rows = near_copies(prose)
    docs = spark.createDataFrame([*rows, (None, "one")], "doc_id long, text string").selectExpr("*", "1 AS kept")
    kept = drop_near_duplicates(docs, shingle_words=5)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _, _, own in groups_by_brute_force(rows, 5, 80) if own} | {None}


@pytest.mark.parametrize("words", [8, 200, 800, 5000])
def test_signatures_tell_strangers_from_copies(spark, prose, words):
    strangers = [prose(words) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([*strangers, strangers[0] + " end"])), "doc_id long, text string")
    rows = sorted(sketch(docs, 5, 0.8, 1e-5).select("doc_id", "signature").collect())
    signatures = np.array([list(r["signature"]) for r in rows], np.uint8)
    assert survivors(signatures, signatures[0], np.arange(1, 21), fewest_equal(0.8, 1e-5)).tolist() == [20]


def test_repeated_rows_of_a_kept_document_stay_once(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (3, "d e f"), (3, "g h i"), (None, "a b c")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c"), (3, "d e f"), (3, "g h i"), (None, "a b c")]


def test_copies_meet_though_a_stranger_leads_their_key(spark):
    alike, other = bytearray(b"a" * SIGNATURE), [bytearray(bytes([i]) * SIGNATURE) for i in range(5)]
    led_by = {strangers: [(i, other[i], [7]) for i in range(strangers)] + [(8, alike, [7]), (9, alike, [7])] for strangers in (1, 2, 5)}
    for strangers, rows in led_by.items():
        distinct = spark.createDataFrame(rows, "doc_id long, signature binary, bands array<long>")
        clusters = {r["doc_id"]: r["cluster"] for r in _candidate_clusters(distinct, SIGNATURE // 3).collect()}
        assert clusters[8] == clusters[9] and (strangers > 2 or 0 not in clusters)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_a_null_character_belongs_to_its_word():
    shingler = Shingler(1)
    assert len(shingler.word_hashes("a\x00b c\x0bd")) == 3
    assert len(set(shingler.word_hashes("a\x00b ab a\x00 a").tolist())) == 4
