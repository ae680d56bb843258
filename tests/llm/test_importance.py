import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from tillroll.llm.importance import draw_like_target

BUCKETS = 50


def features(text, run_words):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def brute_force(docs, target, percent, run_words, min_words, seed):
    source = Counter(b for _, text in docs for b in features(text, run_words)[1])
    wanted = Counter(b for text in target for b in features(text, run_words)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text, run_words)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + BUCKETS) / ((source[b] + 1) * (t_all + BUCKETS)))) for b in found
        )
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    open_rows = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(open_rows[: len(open_rows) * percent // 100], 1):
        row[5] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("run_words", [1, 3])
def test_draw_equals_brute_force(spark, prose, run_words):
    texts = [prose(n) for n in range(3, 60)] + [None, "", " ?! ", "Ünï-cødé x_y 12" * 9, "word " * 50_000]
    docs = [(i * 7 % 101, text) for i, text in enumerate(texts)] + [(None, texts[40]), (3, texts[50]), (3, texts[50])]
    target = [prose(30), "word salad", None, ""]
    got = draw_like_target(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS part").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, run_words=run_words, buckets=BUCKETS, min_words=10, seed=7,
    )
    assert Counter(map(tuple, got.collect())) == brute_force(docs, target, 30, run_words, 10, 7)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert draw_like_target(none, one).count() == 0
    assert draw_like_target(one, none, percent=100, min_words=1).first()["rank"] == 1
