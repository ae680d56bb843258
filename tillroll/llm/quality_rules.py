"""Rule-based filtering of documents, including lines that many documents of a site share.

Each text is measured (words, symbols, repeated lines and phrases) and fails the
basic rules if it is very short or mostly repeats itself. Then lines that too
many documents of the same site hold are removed, and a document of which too
little is left is rejected. All of it is DataFrame functions; a document's own
measures need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.site_lines import frequent_lines, line_key, lines_of

SPACES = "[ \\t-\\r]+"
SYMBOLS = "[^#*$%&|<>]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_phrase_words(words: Column, size: int = 5) -> Column:
    """How many words lie in runs of `size` words that occur twice or more among `words`.

    Runs are compared by hash. Sorting them brings equal ones together, so the work
    grows with n log n; texts without any repeated run skip it.
    """

    def covered(places: Column) -> Column:
        """Words in runs that start at `places` (ascending)."""
        steps = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def in_repeats(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def repeated(sorted_pairs: Column) -> Column:
            equal = F.filter(
                sorted_pairs,
                lambda pair, i: pair["run"].eqNullSafe(F.get(sorted_pairs, i - 1)["run"])
                | pair["run"].eqNullSafe(F.get(sorted_pairs, i + 1)["run"]),
            )
            return with_value(F.sort_array(F.transform(equal, lambda pair: pair["at"])), covered)

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(with_value(pairs, repeated))

    def from_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - size)
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
        return F.when(F.size(hashes) < size, 0).otherwise(with_value(runs, in_repeats))

    return with_value(F.transform(words, lambda word: F.xxhash64(word)), from_hashes)


def measures(text: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text that is not null."""
    lines = F.filter(lines_of(text), lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")) != "")
    of_words = with_value(
        words_of(text),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            repeated_phrase_words(words).alias("n_repeat_words"),
        ),
    )
    of_lines = with_value(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))
    return [of_words.alias("of_words"), F.length(F.regexp_replace(text, SYMBOLS, "")).alias("n_symbols"), of_lines.alias("n_dup_lines")]


def judge_quality(
    docs: DataFrame,
    site: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_line_share: float = 0.01,
    min_line_documents: int = 10,
    min_words_left: float = 0.2,
) -> DataFrame:
    """Measures and verdict for each row of `docs` (doc_id, text, `site`).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_shared_words and kept. base_failed: fewer than `min_words` words
    or more than `max_repeat_percent` % of them in repeated five-word runs.
    n_shared_words counts the words of lines that more than `max_line_share` of the
    site's documents, and at least `min_line_documents`, hold. A document is kept if
    it passes the basic rules and `min_words_left` of its words remain without them.
    Null and empty texts have no words and fail; rows without a site form one site;
    repeated rows are judged alike; other columns are ignored.
    """
    frequent = frequent_lines(docs, site, max_line_share, min_line_documents)
    text = F.coalesce(docs["text"], F.lit(""))
    keys = frequent["line_keys"]
    shared = F.filter(lines_of(text), lambda line: F.array_contains(keys, line_key(line)))
    shared_words = F.when(keys.isNull(), 0).otherwise(F.size(words_of(F.array_join(shared, "\n"))))
    measured = docs.join(frequent, docs[site].eqNullSafe(frequent["line_site"]), "left").select(
        docs["doc_id"], *measures(text), shared_words.alias("n_shared_words")
    )
    n_words, repeated = F.col("of_words.n_words"), F.col("of_words.n_repeat_words")
    failed = (n_words < min_words) | (100 * repeated > max_repeat_percent * n_words)
    left = n_words - F.col("n_shared_words") >= min_words_left * n_words
    return measured.select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        F.col("of_words.word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        failed.alias("base_failed"),
        F.col("n_shared_words").cast("long").alias("n_shared_words"),
        (~failed & left).alias("kept"),
    )
