"""Compare extracted facts: with the release before, and with their own published subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions import blank_to_null, count_kind, ustrip
from sheetfold.functions.text import WS_CLASS
from sheetfold.operators.body import cell_count
from sheetfold.operators.hierarchy import recover_hierarchy
from sheetfold.operators.reshape import expand_periods

LABELS = [f"label_{k}" for k in range(1, 5)]
# Label columns of the layouts that do not lead with province and categories, outermost first.
STREAM_LABELS = {
    "hc": ["country_citizenship"],
    "asylum": ["claim_office_type", "province_territory"],
    "study": ["province_territory", "study_level"],
}
OTHER_LABELS = ["province_territory", "category_1", "category_2", "category_3"]


def fact_labels() -> list[Column]:
    """label_1 to label_4 of extracted fact rows, trimmed, blank ones null."""
    out = []
    for k, name in enumerate(LABELS):
        col = F.col(OTHER_LABELS[k])
        for stream, columns in STREAM_LABELS.items():
            own = F.col(columns[k]) if k < len(columns) else F.lit(None).cast("string")
            col = F.when(F.col("stream") == stream, own).otherwise(col)
        out.append(blank_to_null(col).alias(name))
    return out


def release_changes(facts: DataFrame, releases: DataFrame) -> DataFrame:
    """Counts that differ between each release of a report and the one before it.

    ``releases`` holds the usable releases (report, stream, release_month, workbook, sheet), ``facts``
    the rows extracted from them. Each fact counts for its own release and as the old value of
    the next one, so one aggregate compares all releases.
    """
    order = Window.partitionBy("report", "stream").orderBy("release_month")
    months = releases.select("report", "stream", "release_month").distinct().select(
        "*", F.lag("release_month").over(order).alias("before"), F.lead("release_month").over(order).alias("after"))
    placed = releases.join(months, ["report", "stream", "release_month"])
    sides = F.array(F.struct(F.col("before").alias("old_release"), F.col("release_month").alias("new_release"), F.lit(True).alias("is_new")),
                    F.struct(F.col("release_month").alias("old_release"), F.col("after").alias("new_release"), F.lit(False).alias("is_new")))
    rows = facts.join(placed, ["workbook", "sheet", "stream"]).select(
        "report", "stream", *fact_labels(),
        F.when(F.col("stream") == "hc", False).otherwise(F.coalesce("total_flag", F.lit(False))).alias("total_flag"),
        "year", "month", "value", F.inline(sides)).where("old_release IS NOT NULL AND new_release IS NOT NULL")
    sums = rows.groupBy("report", "stream", "old_release", "new_release", *LABELS, "total_flag", "year", "month").agg(
        F.sum(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"), F.sum(F.when(F.col("is_new"), F.col("value"))).alias("new_value"))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("revised")
    return sums.where("NOT old_value <=> new_value").withColumn("change", change)


def group_label(col) -> Column:
    """A label as its group is named: without ' (subcategory)' and a final word Total; a bare Total stays."""
    t = F.regexp_replace(ustrip(col), r" \(subcategory\)$", "")
    return blank_to_null(F.regexp_replace(t, rf"(?i)(?:{WS_CLASS}*-{WS_CLASS}*|{WS_CLASS}+)Total$", ""))


# The labels of extracted rows as their groups are named.
GROUPS = [f"group_{k}" for k in range(1, 5)]


def group_labels(facts: DataFrame) -> list[Column]:
    """label_1 to label_4 as groups are named. Extracted rows bring them along, found once for all their periods."""
    named = [F.col(c) for c in GROUPS] if GROUPS[0] in facts.columns else [group_label(c) for c in fact_labels()]
    return [c.alias(name) for c, name in zip(named, LABELS)]


def subtotal_levels(facts: DataFrame) -> DataFrame:
    """Each group of a sheet's rows by its first 0 to 3 labels: the sum of its details beside the
    published subtotal.

    A detail row counts in every group above its last label, and on level 0; a published row in
    the group it names. Details are summed by their whole label path before they spread over the levels.
    """
    keys = ["workbook", "sheet", "stream", "year", "month"]
    labelled = facts.select(*keys, F.coalesce("total_flag", F.lit(False)).alias("published"), "value", *group_labels(facts))
    rows = labelled.groupBy(*keys, "published", *LABELS).agg(F.sum("value").alias("value"))
    last = F.greatest(F.lit(0), *[F.when(F.col(c).isNotNull(), k) for k, c in enumerate(LABELS, start=1)])
    grand = (last == 1) & (F.lower("label_1") == "total")
    own = F.when(grand, F.array(F.lit(0))).when(last > 0, F.array(last)).otherwise(F.array().cast("array<int>"))
    above = F.sequence(F.lit(0), F.greatest(last - 1, F.lit(0)))
    rows = rows.withColumn("level", F.explode(F.when(F.col("published"), own).otherwise(above))).where("level <= 3")
    groups = rows.select(*keys, "level", "published", "value",
                         *[F.when(F.col("level") >= k, F.col(c)).alias(c) for k, c in enumerate(LABELS[:3], start=1)])
    sums = groups.groupBy(*keys, "level", *LABELS[:3]).agg(
        F.coalesce(F.sum(F.when(~F.col("published"), F.col("value"))), F.lit(0)).cast("bigint").alias("recomputed"),
        F.sum(F.when(F.col("published"), F.col("value"))).alias("published"))
    return sums.select("workbook", "sheet", "stream", "level", *LABELS[:3], "year", "month", "recomputed", "published",
                       (F.col("published") - F.col("recomputed")).alias("gap"))


# Smallest and largest true count behind a suppressed one, the least count that is rounded, and how far rounding goes.
SUPPRESSED_RANGE = (1, 4)
LEAST_ROUNDED, ROUNDING = 5, 2


def error_bounds(extraction) -> DataFrame:
    """Detail totals per stream and year with the smallest and largest true total that the printed counts allow.

    Cells that hold neither a count nor the suppression token are ``unreadable`` and add nothing.
    """
    kind, value = count_kind(F.col("text")), cell_count(F.col("text"), F.col("padded_token_counts"))
    body = extraction.slice(F.struct(kind.alias("kind"), value.alias("value")), F.col("cell.kind") != "blank")
    cells = expand_periods(recover_hierarchy(body), extraction.layouts.where("reason IS NULL")).where("NOT coalesce(total_flag, false)")
    kind, value = F.col("cell.kind"), F.coalesce("cell.value", F.lit(0))
    hidden, rounded = F.coalesce(kind == "suppressed", F.lit(False)), value >= LEAST_ROUNDED
    low = F.when(hidden, SUPPRESSED_RANGE[0]).when(rounded, F.greatest(F.lit(LEAST_ROUNDED), value - ROUNDING)).otherwise(value)
    high = F.when(hidden, SUPPRESSED_RANGE[1]).when(rounded, value + ROUNDING).otherwise(value)
    return cells.groupBy("stream", "year").agg(
        F.sum(value).alias("value"), F.sum(low).alias("lowest"), F.sum(high).alias("highest"),
        F.count_if(hidden).alias("suppressed"), F.count_if(kind == "junk").alias("unreadable"))


RELEASE_KEYS = ["report", "stream", "table_no", *LABELS, "year", "month"]
YEAR_KEYS = ["report", "stream", "year"]


def release_counts(facts: DataFrame, releases: DataFrame, keys=RELEASE_KEYS) -> DataFrame:
    """Counts of each release of each report, summed by ``keys``, by default table, labels and period; ``detail`` sums details alone.

    ``facts`` needs the extracted rows with ``table_no``; a report may print labels differently in each release, so they are
    cleaned as groups are named.
    """
    named = facts.join(releases.select("report", "stream", "release_month", "workbook", "sheet").distinct(), ["workbook", "sheet", "stream"])
    rows = named.select("report", "stream", "release_month", "table_no", *group_labels(named), F.coalesce("total_flag", F.lit(False)).alias("total_flag"), "year", "month", "value")
    return rows.groupBy(*keys, "release_month").agg(
        F.sum("value").alias("value"), F.max("total_flag").alias("total_flag"), F.sum(F.when(~F.col("total_flag"), F.col("value"))).alias("detail"))


def newest_counts(counts: DataFrame) -> DataFrame:
    """Every count that any release has, with its value in the newest release that has it."""
    return counts.groupBy(*RELEASE_KEYS).agg(
        F.max("total_flag").alias("total_flag"), F.max_by("value", "release_month").alias("value"), F.max("release_month").alias("release_month"),
        F.count("*").cast("int").alias("releases"))


def vintages(counts: DataFrame) -> DataFrame:
    """Yearly detail totals per stream as they were known after each month in which it had a release.

    At each such month a report stands as in its newest release so far. Sums per release and year are small;
    only these meet the months in which they were the newest.
    """
    releases = counts.select("stream", "report", "release_month").distinct()
    months = releases.select("stream", F.col("release_month").alias("as_of")).distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("stream").orderBy("as_of")))
    until = F.lead("release_month").over(Window.partitionBy("stream", "report").orderBy("release_month"))
    known = releases.withColumn("until", until).join(months, "stream").where("as_of >= release_month AND (until IS NULL OR as_of < until)")
    sums = counts.where("detail IS NOT NULL").groupBy("stream", "report", "release_month", "year").agg(F.sum("detail").alias("value"))
    totals = sums.join(known, ["stream", "report", "release_month"]).groupBy("stream", "as_of", "number", "year").agg(
        F.sum("value").alias("value"), F.count("*").alias("reports"))
    before = F.max("value").over(Window.partitionBy("stream", "year").orderBy("number").rangeBetween(-1, -1))
    return totals.select("stream", "as_of", "year", "value", "reports", (F.col("value") - before).alias("change"))


def printed_total_gaps(extraction) -> DataFrame:
    """Quarter and year totals printed on monthly reports beside the sum of the months they cover, row by row.

    Which columns a printed total covers is found once per sheet; each report row then adds up the counts it holds there,
    so that its months are never spread over rows of their own.
    """
    def covered(total: Column) -> Column:
        months = F.filter("periods", lambda p: (p["year"] == total["year"]) & (total["quarter"].isNull() | (F.ceil(p["month"] / 3) == total["quarter"])))
        return F.transform(months, lambda p: p["col_idx"])

    totals = F.transform("total_columns", lambda t: F.struct(t["col_idx"].alias("col_idx"), t["year"].alias("year"), t["quarter"].alias("quarter"), covered(t).alias("covered")))
    lay = extraction.layouts.where("reason IS NULL AND rule.periods = 'month'").select("sheet_id", "workbook", "sheet", "stream", totals.alias("totals"))
    rows = recover_hierarchy(extraction.slice(all_columns=True)).select("sheet_id", "row_idx", "cells").join(lay, "sheet_id")
    placed = rows.select("workbook", "sheet", "stream", "row_idx", "cells", F.inline("totals"))

    def count(col: Column) -> Column:
        return F.coalesce(F.try_element_at("cells", col), F.lit(0).cast("bigint"))

    published, recomputed = count(F.col("col_idx")), F.aggregate("covered", F.lit(0).cast("bigint"), lambda total, col: total + count(col))
    return placed.select("workbook", "sheet", "stream", "row_idx", "col_idx", "year", "quarter", published.alias("published"), recomputed.alias("recomputed")).withColumn(
        "gap", F.col("published") - F.col("recomputed"))
