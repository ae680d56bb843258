"""Ranges of months as blocks of 1, 2, 4, 8 ... months."""

from tillroll.plans.requests import month_blocks


def test_every_range_is_made_up_of_few_blocks(spark):
    start, months = 24_251, 25
    ranges = [(first, last) for first in range(start, start + months) for last in range(first - 1, start + months)]
    rows = spark.createDataFrame([(f"{a}-{b}", a, b) for a, b in ranges], "name string, first int, last int")
    found = {f"{a}-{b}": [] for a, b in ranges}
    for name, level, block in month_blocks(rows, months).collect():
        found[name].append(range(block << level, (block + 1) << level))
    for a, b in ranges:
        blocks = found[f"{a}-{b}"]
        assert sorted(month for block in blocks for month in block) == list(range(a, b + 1))
        assert len(blocks) <= 2 * max(b - a + 1, 1).bit_length()


def test_no_months(spark):
    assert month_blocks(spark.createDataFrame([], "name string, first int, last int"), 0).count() == 0
