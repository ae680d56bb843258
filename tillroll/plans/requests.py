"""Report requests answered in one batch.

Stored requests each name a month range, a country list and a top-N. Rather
than filtering the fact lines once per request, the batch:

1. normalises every request to whole months and a distinct country set, and
   keys identical filters by their smallest request id, so repeated filters
   are computed once;
2. expands each filter into the (month, country) cells it selects, joining the
   months against the small table of months that have data;
3. aggregates the fact lines per cell (and per customer, product or invoice
   where a KPI needs it), stores each aggregate, and derives every section from
   these, so the number of sections doesn't change how often the lines are read.
   What it derives for each filter is stored too, which keeps every plan small;
4. sums countries up over blocks of 1, 2, 4, 8 ... months as well. A filter's range
   is a few such blocks, so the rows joined for it grow with the logarithm of its
   months;
5. keeps the monthly revenue of each customer and product in one row for each area,
   which is a country or everywhere. What one of them spent or sold in an area and a
   range of months serves all filters that select both, and is computed where it is
   needed, so that the customers and products of each filter are never stored.

A filter listing countries joins on (month, country); an all-countries filter
joins on month alone. Names are matched exactly; a list of names that match
nothing selects no line. Filters that select nothing yield null KPIs and no
series rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, money_sum, safe_ratio
from tillroll.functions.text import product_label
from tillroll.operators.retention import AS_WRITTEN, CALENDAR, retention_series
from tillroll.plans.report import KPI_COLUMNS
from tillroll.session import cut_lineage, store

DEFAULT_TOP_N = 10
EVERYWHERE = "*"
SPAN = ["area", "first", "last"]
TOTAL_TYPE = "decimal(38,4)"


def country_area(country) -> F.Column:
    """The area of one country, which no country's name can confuse with everywhere."""
    return F.concat(F.lit("="), country)


def revenue_within(first, last) -> F.Column:
    """Sum of the `sales` of these months; null when there are none."""
    return F.aggregate(F.sequence(first, last), F.lit(None).cast(TOTAL_TYPE), lambda total, month: F.coalesce(
        total + F.element_at("sales", month), F.element_at("sales", month), total).cast(TOTAL_TYPE))


def running_sales(start: int, end: int) -> F.Column:
    """Revenue and months with `sales` before each month from `start` to the one after `end`."""
    def row(total, months):
        return F.array(F.struct(total.cast(TOTAL_TYPE).alias("total"), months.alias("months")))

    def extended(running, month):
        before, rev = F.element_at(running, -1), F.element_at("sales", month)
        return F.concat(running, row(before["total"] + F.coalesce(rev, F.lit(0)), before["months"] + rev.isNotNull().cast("int")))

    return F.aggregate(F.sequence(F.lit(start), F.lit(end)), row(F.lit(0), F.lit(0)), extended)


def value_range(total) -> F.Column:
    """Number of the value range that holds a total: 32 for each power of two."""
    return F.floor(F.log2(F.greatest(total, F.lit(2.0 ** -32))) * 32).cast("int")


def month_number(month) -> F.Column:
    """Months counted through all years."""
    return F.year(month) * 12 + F.month(month) - 1


def month_blocks(ranges: DataFrame, months: int) -> DataFrame:
    """The fewest blocks that make up each range of month numbers `first` to `last`, as (..., level, block).

    Block b of level k holds the 2**k months from b * 2**k on. No range may be
    longer than `months`. A range that ends before it starts has no blocks.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(max(months, 1).bit_length() - 1))).alias("level")
    size = F.call_function("shiftleft", F.lit(1), F.col("level"))
    inside = ranges.select("*", levels).select(
        "*", F.ceil(F.col("first") / size).cast("int").alias("low"), (F.floor((F.col("last") + 1) / size) - 1).cast("int").alias("high"))
    # Of the blocks inside the range, only the outer ones can be without a larger block around them that is inside too.
    outer = F.array_compact(F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 0, F.col("high"))))
    return inside.filter("low <= high").select(
        *[c for c in ranges.columns if c not in ("first", "last")], "level", F.explode(F.array_distinct(outer)).alias("block"))


class SalesCells:
    """The fact lines summed up by month and country, each aggregate stored when first used."""

    def __init__(self, fct: DataFrame):
        self.fct = fct

    def _revenue_by(self, *columns: str) -> DataFrame:
        grouped = self.fct.groupBy("invoice_month", "country", *columns)
        return store(grouped.agg(money_sum("line_revenue").alias("rev")))

    @cached_property
    def revenue(self) -> DataFrame:
        return self._revenue_by()

    @cached_property
    def retention(self) -> DataFrame:
        """The retention rate of each month in both modes, which no filter changes."""
        calendar, as_written = [retention_series(self.customers, mode).select(F.lit(mode).alias("mode"), "invoice_month", "retention_rate")
                                for mode in (CALENDAR, AS_WRITTEN)]
        return store(calendar.unionByName(as_written))

    @cached_property
    def products(self) -> DataFrame:
        return self._revenue_by("stock_code", "description")

    @cached_property
    def customers(self) -> DataFrame:
        """Every buyer of a month is in it, so it also serves retention."""
        return self._revenue_by("customer_id")

    @cached_property
    def invoices(self) -> DataFrame:
        return store(self.fct.select("invoice_no", "invoice_month", "country").distinct())


@dataclass
class RequestBatch:
    """Requests mapped to filter ids, and the cells those filters select."""

    requests: DataFrame   # request_id, filter_id, mode, top_n
    cells_all: DataFrame  # filter_id, invoice_month            (all-countries filters)
    cells_listed: DataFrame  # filter_id, invoice_month, country  (filters with a country list)
    blocks: DataFrame     # filter_id, country_set, level, block
    areas: DataFrame      # filter_id, area, first, last         (one row for each area that a filter selects)
    sales: SalesCells
    start: int            # first and last month with data, as month numbers
    end: int

    def attach(self, agg: DataFrame) -> DataFrame:
        """Tag rows of a (invoice_month, country, ...) aggregate with every filter selecting them."""
        everywhere = agg.join(self.cells_all, "invoice_month")
        listed = agg.join(self.cells_listed, ["invoice_month", "country"])
        return everywhere.unionByName(listed)

    @cached_property
    def _stored_blocks(self) -> DataFrame:
        return cut_lineage(self.blocks)

    def attach_blocks(self, agg: DataFrame) -> DataFrame:
        """The same for sums over time: `rev` of the other columns, in blocks of months, tagged with every filter."""
        keys = [c for c in agg.columns if c not in ("invoice_month", "rev")]
        # Blocks of the calendar that some filter needs: fewer than two for each month, so safe to broadcast.
        needed = self._stored_blocks.select("level", "block").distinct().select(
            "level", "block", F.explode(F.sequence(
                F.call_function("shiftleft", F.col("block"), F.col("level")),
                F.call_function("shiftleft", F.col("block") + 1, F.col("level")) - 1)).alias("month_number"))
        numbered = agg.withColumn("month_number", month_number("invoice_month"))
        sums = cut_lineage(numbered.join(F.broadcast(needed), "month_number")
                           .groupBy("level", "block", *keys).agg(F.sum("rev").alias("rev")))
        everywhere = self._stored_blocks.filter(F.size("country_set") == 0).drop("country_set")
        listed = self._stored_blocks.filter(F.size("country_set") > 0).select(
            "filter_id", "level", "block", F.explode("country_set").alias("country"))
        return sums.join(everywhere, ["level", "block"]).unionByName(sums.join(listed, ["level", "block", "country"]))

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        """Exact revenue per filter and month."""
        return store(self.attach(self.sales.revenue).groupBy("filter_id", "invoice_month").agg(F.sum("rev").alias("rev")))

    @cached_property
    def country_revenue(self) -> DataFrame:
        return self.attach_blocks(self.sales.revenue).groupBy("filter_id", "country").agg(
            as_double(F.sum("rev")).alias("revenue"))

    def in_areas(self, cells: DataFrame) -> DataFrame:
        """Rows of a (invoice_month, country, ...) table for each area that holds them and that some filter selects."""
        areas = F.explode(F.array(F.lit(EVERYWHERE), country_area(F.col("country")))).alias("area")
        placed = cells.select(areas, month_number("invoice_month").alias("month"), "*")
        return placed.join(F.broadcast(self.areas.select("area").distinct()), "area", "left_semi")

    def histories(self, sums: DataFrame, *item: str) -> DataFrame:
        """The monthly revenue of each item in each area, as (area, item, sales)."""
        monthly = self.in_areas(sums).groupBy("area", F.struct(*item).alias("item"), "month").agg(F.sum("rev").alias("rev"))
        return store(monthly.groupBy("area", "item").agg(F.map_from_entries(F.collect_list(F.struct("month", "rev"))).alias("sales")))

    def span_totals(self, histories: DataFrame) -> DataFrame:
        """What each item brought in each area and range of months that some filter selects; computed anew on each use."""
        # Pairs of an area and a range of the calendar, however many filters select them.
        spans = self.areas.groupBy("area").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
        running = histories.select("area", "item", running_sales(self.start, self.end).alias("running"))
        before, until = F.col("running")[F.col("span.first") - self.start], F.col("running")[F.col("span.last") - self.start + 1]
        return (running.join(F.broadcast(spans), "area").select("area", "item", "running", F.explode("spans").alias("span"))
                .filter(until["months"] > before["months"])
                .select("area", "span.first", "span.last", "item", (until["total"] - before["total"]).cast(TOTAL_TYPE).alias("total")))

    def area_totals(self, chosen: DataFrame, histories: DataFrame) -> DataFrame:
        """What the chosen (filter_id, item) brought in each area of their filter."""
        return (chosen.join(self.areas, "filter_id").join(histories, ["area", "item"])
                .select("filter_id", "item", revenue_within("first", "last").alias("total")).filter("total IS NOT NULL"))

    def shared(self, places: DataFrame) -> DataFrame:
        """The (filter_id, item) with two or more of the filter's areas among the item's; `places` has (area, item)."""
        def pairs(table: DataFrame, key: str) -> DataFrame:
            other = table.select(key, F.col("area").alias("other"))
            return table.select(key, "area").join(other, key).filter("area < other")

        return pairs(self.areas, "filter_id").join(pairs(places.filter(F.col("area") != EVERYWHERE), "item"),
                                                   ["area", "other"]).select("filter_id", "item").distinct()

    @cached_property
    def top_products(self) -> DataFrame:
        """Products of each filter ranked by revenue, kept up to the largest N its requests ask for.

        Of a filter's areas, take the one whose N-th product brought most. The N
        best products of the filter brought no less in total, and so, in one area
        at least, that amount divided by the number of areas. Only products that
        did are summed up over the areas. This holds as no revenue is negative.
        """
        histories = self.histories(self.sales.products, "stock_code", "description")
        # The KPIs need the first product. The largest N is one number; a literal limit
        # lets Spark cut each range's products to N per partition before the shuffle.
        wanted = self.requests.groupBy("filter_id").agg(F.greatest(F.max("top_n"), F.lit(1)).alias("n"))
        max_n = wanted.agg(F.max("n")).first()[0] or 1
        best = Window.partitionBy(*SPAN).orderBy(F.col("total").desc())
        leaders = (self.span_totals(histories).select(*SPAN, "total").withColumn("n", F.row_number().over(best))
                   .filter(F.col("n") <= F.lit(int(max_n))))
        asked = self.areas.join(wanted, "filter_id")
        # A little less than the bound, as totals are compared as doubles.
        least = store(asked.join(leaders, [*SPAN, "n"], "left").groupBy("filter_id").agg(
            (F.coalesce(as_double(F.max("total")), F.lit(0.0)) / F.count(F.lit(1)) * (1 - 1e-9)).alias("least")))
        bounded = self.areas.join(least, "filter_id")
        lowest = bounded.groupBy(*SPAN).agg(F.min("least").alias("lowest"))
        strong = self.span_totals(histories).join(F.broadcast(lowest), SPAN).filter("total >= lowest")
        chosen = bounded.join(strong, SPAN).filter("total >= least").select("filter_id", "item").distinct()
        totals = self.area_totals(chosen, histories).groupBy("filter_id", "item").agg(
            as_double(F.sum("total")).alias("total_revenue")).select("filter_id", "item.*", "total_revenue")
        order = Window.partitionBy("filter_id").orderBy(
            F.col("total_revenue").desc(), F.col("stock_code").asc_nulls_last(), F.col("description").asc_nulls_last())
        return store(totals.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= F.lit(int(max_n)))
                     .join(wanted, "filter_id").filter("position <= n").drop("n"))

    @cached_property
    def invoice_counts(self) -> DataFrame:
        """Distinct invoices per filter."""
        placed = self.in_areas(self.sales.invoices).groupBy("area", F.col("invoice_no").alias("item")).agg(
            F.array_sort(F.collect_set("month")).alias("months"))
        placed = store(placed)
        # Nearly all invoices lie in one month, so few lists of months differ.
        alike = placed.groupBy("area", "months").agg(F.count(F.lit(1)).alias("invoices"))
        inside = F.exists("months", lambda month: month.between(F.col("first"), F.col("last")))
        spans = self.areas.select(*SPAN).distinct()
        counts = spans.join(alike, "area").filter(inside).groupBy(*SPAN).agg(F.sum("invoices").alias("n"))
        # An invoice in several areas of a filter was counted in each.
        again = (self.shared(placed).join(self.areas, "filter_id").join(placed, ["area", "item"]).filter(inside)
                 .groupBy("filter_id", "item").agg((1 - F.count(F.lit(1))).alias("n")))
        return store(self.areas.join(counts, SPAN).select("filter_id", "n").unionByName(again.select("filter_id", "n"))
                     .groupBy("filter_id").agg(F.sum("n").alias("invoices")))

    @cached_property
    def customer_medians(self) -> DataFrame:
        """Exact median of what the customers of each filter spent in it (mean of the middle two for an even count).

        Customers are counted by value range first, then only the values of the
        ranges with the middle ranks are ordered. A customer who bought in several
        areas of a filter counts once with the sum, and the parts are taken off.
        """
        histories = self.histories(self.sales.customers, "customer_id")
        spent = self.span_totals(histories).select(*SPAN, as_double("total").alias("total")).withColumn("range", value_range(F.col("total")))
        parts = self.area_totals(self.shared(histories.select("area", "item")), histories).groupBy("filter_id", "item").agg(
            as_double(F.sum("total")).alias("whole"), F.collect_list(as_double("total")).alias("parts"))
        whole = F.array(F.struct(F.col("whole").alias("total"), F.lit(1).alias("n")))
        off = F.transform("parts", lambda part: F.struct(part.alias("total"), F.lit(-1).alias("n")))
        moved = store(parts.select("filter_id", F.explode(F.concat(whole, off)).alias("value")).groupBy("filter_id", "value.total")
                      .agg(F.sum("value.n").alias("n")).withColumn("range", value_range(F.col("total"))))

        counts = spent.groupBy(*SPAN, "range").agg(F.count(F.lit(1)).alias("n"))
        by_range = self.areas.join(counts, SPAN).select("filter_id", "range", "n").unionByName(
            moved.select("filter_id", "range", "n")).groupBy("filter_id", "range").agg(F.sum("n").alias("n"))
        all_of = Window.partitionBy("filter_id")
        upto = all_of.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
        middle = store(
            by_range.select("filter_id", "range", "n", F.sum("n").over(upto).alias("upto"), F.sum("n").over(all_of).alias("customers"))
            .withColumns({"low": F.floor((F.col("customers") + 1) / 2), "high": F.floor(F.col("customers") / 2) + 1})
            .withColumn("before", F.col("upto") - F.col("n"))
            .filter("(before < low AND low <= upto) OR (before < high AND high <= upto)")
            .select("filter_id", "range", "before", "low", "high"))

        asked = self.areas.join(middle, "filter_id")
        values = (spent.join(F.broadcast(asked.select(*SPAN, "range").distinct()), [*SPAN, "range"], "left_semi")
                  .groupBy(*SPAN, "range", "total").agg(F.count(F.lit(1)).alias("n")))
        columns = ["filter_id", "before", "low", "high", "total", "n"]
        near = asked.join(values, [*SPAN, "range"]).select(*columns).unionByName(
            moved.join(middle, ["filter_id", "range"]).select(*columns))
        ranked = near.groupBy("filter_id", "low", "high", "total").agg(F.sum("n").alias("n"), F.min("before").alias("before"))
        running = all_of.orderBy("total").rowsBetween(Window.unboundedPreceding, 0)
        ranked = ranked.select("*", (F.min("before").over(all_of) + F.sum("n").over(running)).alias("upto"))
        return store(ranked.groupBy("filter_id").agg(((
            F.min(F.when(F.col("upto") >= F.col("low"), F.col("total")))
            + F.min(F.when(F.col("upto") >= F.col("high"), F.col("total")))) / 2).alias("median_clv")))


def plan_requests(requests: DataFrame, fct: DataFrame) -> RequestBatch:
    mode = F.when(F.col("retention_mode") == AS_WRITTEN, F.lit(AS_WRITTEN)).otherwise(F.lit(CALENDAR))
    normalized = requests.select(
        "request_id",
        F.last_day("start_date").alias("first_month"),
        F.last_day("end_date").alias("last_month"),
        F.array_sort(F.array_distinct(F.coalesce("countries", F.array().cast("array<string>")))).alias("country_set"),
        mode.alias("mode"),
        F.coalesce(F.col("top_n"), F.lit(DEFAULT_TOP_N)).alias("top_n"),
    )
    keys = ["first_month", "last_month", "country_set"]
    filters = normalized.groupBy(*keys).agg(F.min("request_id").alias("filter_id"))
    mapped = normalized.join(filters, keys).select("request_id", "filter_id", "mode", "top_n")

    sales = SalesCells(fct)
    # Months with data: one row per calendar month, so broadcasting it is safe.
    months = F.broadcast(sales.revenue.select("invoice_month").distinct())
    in_range = filters.join(
        months,
        (months["invoice_month"] >= filters["first_month"]) & (months["invoice_month"] <= filters["last_month"]),
    )
    cells_all = in_range.filter(F.size("country_set") == 0).select("filter_id", "invoice_month")
    cells_listed = (
        in_range.filter(F.size("country_set") > 0)
        .select("filter_id", "invoice_month", F.explode("country_set").alias("country"))
    )
    # Ranges are cut to the trading span, one row, which bounds the size of blocks.
    start, end = months.agg(F.min(month_number("invoice_month")), F.max(month_number("invoice_month"))).first()
    ranges = filters.select(
        "filter_id", "country_set",
        F.greatest(month_number("first_month"), F.lit(start)).alias("first"),
        F.least(month_number("last_month"), F.lit(end)).alias("last"),
    ).filter(F.lit(start is not None) & F.col("first_month").isNotNull() & F.col("last_month").isNotNull())
    blocks = month_blocks(ranges, 0 if start is None else end - start + 1)
    listed = F.when(F.size("country_set") > 0, F.transform("country_set", country_area)).otherwise(F.array(F.lit(EVERYWHERE)))
    areas = ranges.filter("first <= last").select("filter_id", F.explode(listed).alias("area"), "first", "last")
    # Names that match no country would only widen the search for a filter's best products.
    held = sales.revenue.select(F.explode(F.array(F.lit(EVERYWHERE), country_area(F.col("country")))).alias("area")).distinct()
    return RequestBatch(mapped, cells_all, cells_listed, blocks, store(areas.join(F.broadcast(held), "area", "left_semi")), sales,
                        start or 0, end or 0)


def _per_request(batch: RequestBatch, per_filter: DataFrame, *cols: str) -> DataFrame:
    return batch.requests.select("request_id", "filter_id").join(per_filter, "filter_id").select("request_id", *cols)


def mrr_per_request(requests: DataFrame, fct: DataFrame) -> DataFrame:
    """(request_id, invoice_month, mrr) for months with lines inside each request's filter."""
    batch = plan_requests(requests, fct)
    monthly = batch.monthly_revenue.select("filter_id", "invoice_month", as_double("rev").alias("mrr"))
    return _per_request(batch, monthly, "invoice_month", "mrr")


def revenue_by_country_per_request(requests: DataFrame, fct: DataFrame) -> DataFrame:
    """(request_id, country, revenue) for countries with lines inside each request's filter."""
    batch = plan_requests(requests, fct)
    return _per_request(batch, batch.country_revenue, "country", "revenue")


def top_products_per_request(requests: DataFrame, fct: DataFrame) -> DataFrame:
    """Each request's first N products (N from the request, 10 when unset), with position and label."""
    batch = plan_requests(requests, fct)
    return (
        batch.requests.join(batch.top_products, "filter_id")
        .filter(F.col("position") <= F.col("top_n"))
        .select("request_id", F.col("position").cast("int").alias("position"), "stock_code", "description",
                "total_revenue", product_label("stock_code", "description").alias("label"))
    )


def filter_kpis(batch: RequestBatch) -> DataFrame:
    """Per filter: current MRR, AOV over distinct invoices, exact median CLV, top product revenue."""
    monthly = batch.monthly_revenue
    current = monthly.groupBy("filter_id").agg(
        as_double(F.max_by("rev", "invoice_month")).alias("current_mrr"),
        F.sum("rev").alias("__revenue"),
    )

    top = batch.top_products.filter(F.col("position") == 1).select(
        "filter_id", F.col("total_revenue").alias("top_product_revenue"))

    return (
        current.join(batch.invoice_counts, "filter_id", "left")
        .join(batch.customer_medians, "filter_id", "left")
        .join(top, "filter_id", "left")
        .select("filter_id", "current_mrr",
                safe_ratio(F.col("__revenue"), F.col("invoices")).alias("aov"),
                "median_clv", "top_product_revenue")
    )


def kpi_snapshot_per_request(requests: DataFrame, fct: DataFrame) -> DataFrame:
    """One row of the five headline KPIs per request, nulls where its filter keeps nothing."""
    return kpi_snapshot_from(plan_requests(requests, fct))


def report_tables_per_request(requests: DataFrame, fct: DataFrame) -> DataFrame:
    """Every report section of every request, stacked as (request_id, section, key, value)."""
    batch = plan_requests(requests, fct)
    month_key = F.date_format("invoice_month", "yyyy-MM-dd")

    def section(frame: DataFrame, name: str, key, value) -> DataFrame:
        return frame.select("request_id", F.lit(name).alias("section"), key.cast("string").alias("key"),
                            value.cast("double").alias("value"))

    mrr = _per_request(batch, batch.monthly_revenue, "invoice_month", "rev")
    # At most two series of one row per month: small enough to broadcast.
    retention = batch.requests.join(F.broadcast(batch.sales.retention), "mode")
    top = top_products_per_request_from(batch)
    country = _per_request(batch, batch.country_revenue, "country", "revenue")
    kpi_wide = kpi_snapshot_from(batch)
    kpi = kpi_wide.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(k).alias("v")) for k in KPI_COLUMNS])).alias("kv"))
    return (
        section(mrr, "mrr", month_key, F.col("rev"))
        .unionByName(section(retention, "retention", month_key, F.col("retention_rate")))
        .unionByName(section(top, "top_products", F.col("label"), F.col("total_revenue")))
        .unionByName(section(country, "country", F.col("country"), F.col("revenue")))
        .unionByName(section(kpi, "kpi", F.col("kv.k"), F.col("kv.v")))
    )


def top_products_per_request_from(batch: RequestBatch) -> DataFrame:
    return (
        batch.requests.join(batch.top_products, "filter_id")
        .filter(F.col("position") <= F.col("top_n"))
        .select("request_id", "total_revenue", product_label("stock_code", "description").alias("label"))
    )


def kpi_snapshot_from(batch: RequestBatch) -> DataFrame:
    per_filter = filter_kpis(batch)
    retention = batch.sales.retention.groupBy("mode").agg(
        F.max_by("retention_rate", "invoice_month").alias("latest_retention"))
    return (
        batch.requests.join(per_filter, "filter_id", "left")
        .join(F.broadcast(retention), "mode", "left")
        .select("request_id", *KPI_COLUMNS)
    )


def write_per_request(result: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Store a batch result; partitioned output replaces only the requests present in `result`."""
    if partition_by:
        # Few files for each request, instead of one from every task.
        writer = result.hint("rebalance", partition_by).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    else:
        writer = result.write.mode("overwrite")
    writer.parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path).select(*result.columns)
