"""Hierarchy recovery on report bodies with windows partitioned by sheet.

A report prints a parent's name once, on its subtotal row below its children, and
shows only each row's deepest label. The stages below restore full label paths and
subtotal flags. Every window is partitioned by ``sheet_id`` (one id per sheet and
stream) and ordered by ``row_idx``, so sheets never affect one another, cell order
in files is irrelevant, one window partition holds at most one sheet's rows
(bounded by the worksheet row limit), and all windows share the partitioning of
the body's single shuffle, so they add sorts but no exchanges.

Stages, in order: ``backfill_office``, ``trim_footer``,
``drop_stray_rows``, ``normalize_levels``, ``backfill_labels``,
``candidate_level``, ``flag_subtotals``, ``finish_labels``. What each does to a row is
up to the ``rule`` of its layout (see ``rules``), which each body row carries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.text import WS_CLASS
from sheetfold.functions import (
    blank_to_null,
    is_blank,
    is_total_label,
    strip_dash_total,
    strip_total_suffix,
    ustrip,
)
from sheetfold.operators.rules import MAX_DEPTH


def _down():
    return Window.partitionBy("sheet_id").orderBy("row_idx")


def _down_running():
    return _down().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sheet():
    return Window.partitionBy("sheet_id")


def _up(*extra):
    return (
        Window.partitionBy("sheet_id", *extra)
        .orderBy(F.desc("row_idx"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


# Label text exported for a missing value, dropped from bodies.
STRAY_TOKENS = ("", "nan", "NaN", "None")
NOT_STATED = "Not stated"
SUBCATEGORY_SUFFIX = " (subcategory)"

# The labels that report rows end up with, outermost first.
FACT_LABELS = [f"fact_{k}" for k in range(1, MAX_DEPTH + 1)]


def rule(name: str) -> F.Column:
    """What the rule of a row's layout says on one point."""
    return F.col(f"rule.{name}")


def with_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach to each row the ``rule`` of its layout; the table of rules has one row per layout."""
    return rows.join(rules.select("layout", F.struct(*[c for c in rules.columns if c != "layout"]).alias("rule")), "layout")


def _listed(label: F.Column, words: F.Column) -> F.Column:
    """True where the trimmed label equals one of a rule's ``words`` ignoring case."""
    return F.coalesce(F.array_contains(F.transform(words, F.lower), F.lower(ustrip(label))), F.lit(False))


def is_kept_label() -> F.Column:
    """Rows whose first label keeps its suffix and which are details whatever their labels say."""
    return F.coalesce(F.lower(ustrip("label_0")) == F.lower(rule("kept_label")), F.lit(False))


def backfill_office(rows: DataFrame) -> DataFrame:
    """Under rules that fill from the total row, a blank first label takes the nearest non-blank one
    below it, with its '- Total' suffix removed (case sensitive); others are unchanged.

    Adds ``key_label``: the first label, on which the footer and the grand total are found.
    """
    raw = F.col("label_0")
    below = F.last(F.when(~is_blank(raw), raw), ignorenulls=True).over(_up())
    filled = F.regexp_replace(below, WS_CLASS + r"*-" + WS_CLASS + r"*Total$", "")
    return rows.withColumn("key_label", F.when(rule("fill_from_total") & is_blank(raw), filled).otherwise(raw))


def trim_footer(rows: DataFrame, keep_footer: bool = False) -> DataFrame:
    """Cut each sheet after its last 'total' row, which stays if the rule says so, unless ``keep_footer``.

    Adds ``grand_total``: the row is the sheet's last 'total' row.
    """
    t = F.max(F.when(is_total_label("key_label"), F.col("row_idx"))).over(_sheet())
    out = rows.withColumn("_t", t)
    keep = (
        F.lit(keep_footer)
        | F.col("_t").isNull()
        | (F.col("row_idx") < F.col("_t"))
        | ((F.col("row_idx") == F.col("_t")) & rule("keep_total_row"))
    )
    return out.filter(keep).withColumn(
        "grand_total", F.coalesce(F.col("row_idx") == F.col("_t"), F.lit(False))
    ).drop("_t")


def clean_label(level: int) -> F.Column:
    """Text of one of the first two labels, trimmed where the rule cleans it, without its ' Total' suffix."""
    raw = F.col("key_label") if level == 0 else F.col(f"label_{level}")
    stripped = F.when(rule("strip_dash"), strip_total_suffix(raw, strip_dash=True)).otherwise(strip_total_suffix(raw))
    if level == 0:
        stripped = F.when(is_kept_label(), ustrip(raw)).otherwise(stripped)
    cleaned = F.when(rule("total_suffix_level") == level, stripped)
    return cleaned.otherwise(F.when(rule("total_suffix_level").isNull(), ustrip(raw)).otherwise(raw))


def drop_stray_rows(rows: DataFrame) -> DataFrame:
    """Drop rows without a first label and repeated header rows, as the rule says; adds ``top``, the cleaned first label."""
    top = F.col("top")
    stray = (
        (rule("drop_blank_labels") & top.isNull())
        | (rule("drop_missing_tokens") & F.coalesce(top.isin(*STRAY_TOKENS), F.lit(False)))
        | _listed(top, rule("header_labels"))
    )
    return rows.withColumn("top", clean_label(0)).filter(~stray)


def normalize_levels(rows: DataFrame) -> DataFrame:
    """Level labels l0..l3 trimmed of Unicode white space, empty text as null."""
    return rows.select(
        "*",
        blank_to_null("top").alias("l0"),
        *[blank_to_null(f"label_{k}").alias(f"l{k}") for k in (1, 2, 3)],
    )


def backfill_labels(rows: DataFrame) -> DataFrame:
    """Fill blank labels from the nearest labelled row below, where the rule fills parents.

    The top label is filled within the sheet; each middle level k (1 to depth-2)
    only among rows whose already filled labels 0..k-1 are equal (null equals null),
    which a window partitioned by those labels gives directly. The deepest level is
    never filled. Adds f0..f3.
    """
    out, fills = rows, rule("fill_parents")
    for k in range(3):
        above = [f"f{j}" for j in range(k)]
        filled = F.last(f"l{k}", ignorenulls=True).over(_up(*above))
        out = out.withColumn(f"f{k}", F.when(fills & ((F.col("depth") >= k + 2) | F.lit(k == 0)), filled).otherwise(F.col(f"l{k}")))
    return out.withColumn("f3", F.col("l3"))


def candidate_level(rows: DataFrame) -> DataFrame:
    """Index of the deepest filled label, unless it is the leaf level; adds ``candidate``."""
    deepest = F.lit(None).cast("int")
    for k in range(4):
        deepest = F.when(F.col(f"f{k}").isNotNull() & (F.lit(k) < F.col("depth")), F.lit(k)).otherwise(deepest)
    return rows.withColumn("candidate", F.when(deepest < F.col("depth") - 1, deepest))


def flag_subtotals(rows: DataFrame) -> DataFrame:
    """A candidate at level k is a subtotal when the unbroken run of rows just above
    it with equal labels 0..k holds a row with label k+1 set.

    Per level: ``run_start`` is the running maximum row_idx of rows whose labels
    0..k differ from the previous row's (null-safe), ``last_child`` the running
    maximum row_idx of rows with label k+1 set. The run reaches a child exactly when
    last_child >= run_start. Adds ``subtotal``.
    """
    first = F.lag("row_idx").over(_down()).isNull()
    changed = [first | ~reduce(lambda a, b: a & b, [F.col(f"f{j}").eqNullSafe(F.lag(f"f{j}").over(_down())) for j in range(k + 1)]) for k in range(3)]
    # Each select is one pass over the rows, which carry all their counts along.
    out = rows.select("*", *[c.alias(f"_diff{k}") for k, c in enumerate(changed)])
    out = out.select(
        "*",
        *[F.max(F.when(F.col(f"_diff{k}"), F.col("row_idx"))).over(_down_running()).alias(f"_start{k}") for k in range(3)],
        *[F.max(F.when(F.col(f"f{k + 1}").isNotNull(), F.col("row_idx"))).over(_down_running()).alias(f"_child{k}") for k in range(3)],
    )
    sub = F.lit(False)
    for k in range(3):
        sub = F.when(
            F.col("candidate") == k, F.coalesce(F.col(f"_child{k}") >= F.col(f"_start{k}"), F.lit(False))
        ).otherwise(sub)
    return out.withColumn("subtotal", sub).drop(*[f"_{n}{k}" for n in ("diff", "start", "child") for k in range(3)])


def blank_child_flag() -> F.Column:
    """A row with a first but no second label is a subtotal, unless the rule lists it as a detail."""
    return ~is_blank("top") & is_blank(clean_label(1)) & ~_listed(F.col("top"), rule("detail_labels"))


def finish_labels(rows: DataFrame) -> DataFrame:
    """Final labels and flags, as each row's rule says.

    Adds total_flag (null where the layout has no subtotals) and fact_1 to fact_4, the labels of the
    facts. Grand totals are always flagged; details may lose a '- Total' suffix on their second
    label; a child equal to its parent gains ' (subcategory)'; a first label that says so makes the
    second 'Not stated'; a row whose first label is kept is a detail.
    """
    flag = F.when(rule("subtotals") == "blank", blank_child_flag()).when(rule("subtotals") == "children", F.col("subtotal")) | F.col("grand_total")
    flag = F.when(rule("subtotals").isNull(), F.lit(None).cast("boolean")).when(is_kept_label(), F.lit(False)).otherwise(flag)
    out = rows.withColumn("total_flag", flag)
    detail = ~F.coalesce("total_flag", F.lit(False))
    # Layouts that fill parents have clean labels; the others keep theirs as printed, but for the suffix.
    out = out.withColumn("c1", F.when(rule("strip_detail_dash") & detail, strip_dash_total(F.col("f1"))).when(rule("fill_parents"), F.col("f1")).otherwise(clean_label(1)))
    for k in (2, 3):
        own, parent = F.col(f"f{k}"), F.col(f"c{k - 1}")
        alike = (rule("rename_to_level") >= k) & (detail | ~rule("rename_details_only")) & (own == parent)
        out = out.withColumn(f"c{k}", F.when(alike, F.concat(own, F.lit(SUBCATEGORY_SUFFIX))).otherwise(own))
    not_stated = rule("relabel_not_stated") & F.coalesce(F.lower("f0").contains("not stated"), F.lit(False))
    return out.select(
        "*",
        F.when(is_kept_label(), rule("kept_label")).when(rule("fill_parents"), F.col("f0")).otherwise(F.col("top")).alias("out_0"),
        F.when(is_kept_label(), rule("kept_child")).when(not_stated, F.lit(NOT_STATED)).otherwise(F.col("c1")).alias("out_1"),
        F.col("c2").alias("out_2"), F.col("c3").alias("out_3"),
    ).select("*", *[F.when(F.size(rule("labels")) > k, F.col(f"out_{k}")).alias(name) for k, name in enumerate(FACT_LABELS)])


def recover_hierarchy(body: DataFrame, keep_footer: bool = False) -> DataFrame:
    """All stages from a sliced body with its rules to labelled, flagged report rows."""
    rows = backfill_office(body)
    rows = trim_footer(rows, keep_footer=keep_footer)
    rows = drop_stray_rows(rows)
    rows = normalize_levels(rows)
    rows = backfill_labels(rows)
    rows = candidate_level(rows)
    rows = flag_subtotals(rows)
    return finish_labels(rows)
