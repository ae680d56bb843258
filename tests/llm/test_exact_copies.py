import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm.exact_copies import exact_copy_groups

# Made-up texts: case variants, nulls, a repeated row, letters outside ASCII and a long text.
ROWS = [
    (5, "Same text"), (2, "same TEXT"), (9, "SAME text"), (3, "ÉTÉ"), (4, "été"), (6, None), (1, ""), (7, "İ"), (8, "i̇"),
    (10, "twice"), (10, "twice"), (None, "Twice"), (None, "nobody"), (None, "nobody"), (11, "x Y" * 400_000), (12, "X y" * 400_000),
]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(keep):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[lowered(text)].append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        stays = (max if keep == "largest" else min)(known) if known else None
        for place, i in enumerate(sorted(ids, key=lambda i: i != stays)):
            out[i, stays, len(ids), place == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("keep", ["largest", "smallest"])
@pytest.mark.parametrize("weak", [False, True])
def test_groups_equal_brute_force(spark, keep, weak):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS content", "3 AS group_size")
    # A hash of the length alone makes most texts collide.
    hashes = {"content_hash": lambda text: F.length(text).cast("string").cast("binary")} if weak else {}
    got = exact_copy_groups(docs.repartition(3), keep, **hashes)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert Counter(map(tuple, got.collect())) == brute_force(keep)


def test_empty_table(spark):
    assert exact_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
