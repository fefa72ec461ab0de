"""Reports for reviewing books and returns: repeated exports, tax still to be deposited, limits
missed because of split vendor names, corrections of returns, and changes of months reported before."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxrecon.config import NO_SECTION, PAN_NOT_FOUND
from taxrecon.functions import MONEY, compact_key, fy_quarter, month_of, parse_payment_date, reco_key, resolve_pan, row_digest
from taxrecon.operators.lines import is_expense_group, is_tax_line


def _money(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast(MONEY)


def repeated_exports(daybook: DataFrame) -> DataFrame:
    """Vouchers exported more than once, with the amounts that their surplus copies repeat.

    Lines equal in every column of ``daybook`` are copies; all but one of them are surplus.
    ``whole_voucher`` is false when only some of the voucher's lines repeat.
    """
    lines = daybook.select(
        "entity", "voucher_key", "amount", is_expense_group().alias("__expense"), is_tax_line().alias("__tax"),
        row_digest(daybook.columns).alias("__row"),
    )
    distinct = lines.groupBy(lines.columns).agg(F.count(F.lit(1)).alias("__copies"))
    surplus = F.col("__copies") - 1
    repeated = F.col("amount") * surplus
    return (
        distinct.groupBy("entity", "voucher_key")
        .agg(
            F.sum(surplus).alias("surplus_rows"),
            (F.min("__copies") == F.max("__copies")).alias("whole_voucher"),
            _money(-F.sum(F.when(F.col("amount") < 0, repeated))).alias("surplus_debit"),
            _money(F.sum(F.when(F.col("amount") > 0, repeated))).alias("surplus_credit"),
            _money(-F.sum(F.when(F.col("__expense"), repeated))).alias("surplus_expense"),
            _money(F.sum(F.when(F.col("__tax"), repeated))).alias("surplus_tax"),
        )
        .filter(F.col("surplus_rows") > 0)
    )


def tax_payable_ledger(tax_lines: DataFrame) -> DataFrame:
    """Tax withheld and cleared per tax ledger and month, and the balance still to be deposited.

    The running balance is taken over months, of which a ledger has few, not over its lines.
    """
    monthly = tax_lines.groupBy("entity", "ledger", "month").agg(
        _money(F.sum(F.when(F.col("amount") > 0, F.col("amount")))).alias("withheld"),
        _money(-F.sum(F.when(F.col("amount") < 0, F.col("amount")))).alias("cleared"),
    )
    so_far = Window.partitionBy("entity", "ledger").orderBy("month")
    return monthly.withColumn("balance", F.sum(F.col("withheld") - F.col("cleared")).over(so_far).cast(MONEY))


def split_threshold_vendors(expenses: DataFrame) -> DataFrame:
    """Tax ids that reach a section's limit only when the vendor's spellings are added up.

    Limits are tested per spelling, so lines of such a vendor stay untaxed as ``Below Limits``.
    """
    untaxed = F.col("reason") == "Below Limits"
    named = expenses.filter((F.col("pan") != PAN_NOT_FOUND) & (F.col("section") != NO_SECTION))
    groups = named.groupBy("entity", reco_key("pan").alias("pan"), "section").agg(
        F.sort_array(F.collect_set("vendor")).alias("vendors"),
        F.sum("amount").cast(MONEY).alias("total"),
        _money(F.max("limit1")).alias("limit1"),
        F.count(F.when(untaxed, 1)).alias("untaxed_lines"),
        F.sum(F.when(untaxed, F.col("amount"))).cast(MONEY).alias("untaxed_amount"),
    )
    return groups.filter((F.abs("total") >= F.col("limit1")) & (F.col("untaxed_lines") > 0))


def return_corrections(expenses: DataFrame, filed: DataFrame) -> DataFrame:
    """What to correct in filed returns: tax due against tax filed per quarter, tax id and section.

    Differences of up to one rupee pass. ``correction`` says ``section`` where the same tax id has
    tax only in the books under one section and only in the returns under another.
    """
    keys = ["entity", "quarter", "pan", "section"]

    def side(df: DataFrame, due: Column, deducted: Column, in_books: bool) -> DataFrame:
        return df.select(
            "entity", fy_quarter("month").alias("quarter"), reco_key("pan").alias("pan"), "section", "vendor",
            due.cast("long").alias("due"), deducted.cast(MONEY).alias("deducted"), F.lit(in_books).alias("in_books"),
        )

    taxable = expenses.filter(F.col("applicable") & (F.col("section") != NO_SECTION))
    both = side(taxable, F.col("tax"), F.lit(0), True).unionByName(side(filed, F.lit(0), F.col("tds_deducted"), False))
    compared = both.groupBy(keys).agg(
        F.min("vendor").alias("vendor"),
        F.coalesce(F.sum("due"), F.lit(0)).alias("calculated"),
        _money(F.sum("deducted")).alias("filed"),
        F.every(F.col("in_books")).alias("__books_only"),
        F.every(~F.col("in_books")).alias("__filed_only"),
    )
    difference = (F.col("calculated") - F.col("filed")).cast(MONEY)
    wrong = compared.withColumn("difference", difference).filter(F.abs("difference") > 1)
    same_id = Window.partitionBy("entity", "quarter", "pan")
    moved = F.max("__books_only").over(same_id) & F.max("__filed_only").over(same_id)
    one_sided = F.col("__books_only") | F.col("__filed_only")
    correction = (
        F.when(F.coalesce("pan", F.lit("")).isin("", PAN_NOT_FOUND.upper()), "no tax id")
        .when(~one_sided, "amount")
        .when(moved, "section")
        .when(F.col("__books_only"), "add")
        .otherwise("remove")
    )
    return wrong.select(*keys, "vendor", "calculated", "filed", "difference", correction.alias("correction"))


def restated_liability(earlier: DataFrame, later: DataFrame, before: datetime.date) -> DataFrame:
    """Tax due that changed between two runs, for months before ``before``.

    Both are monthly figures by vendor and section; a group that a run lacks counts as 0 there.
    Late vouchers change a month, and so do later lines that lift a vendor's total over a limit.
    """
    keys = ["entity", "month", "vendor", "section"]
    zero = F.lit(0).cast("long")
    runs = earlier.select(*keys, F.col("calculated").alias("previous"), zero.alias("current")).unionByName(
        later.select(*keys, zero.alias("previous"), F.col("calculated").alias("current"))
    )
    sums = runs.filter(F.col("month") < F.lit(before)).groupBy(keys).agg(
        F.sum("previous").alias("previous"), F.sum("current").alias("current")
    )
    return sums.withColumn("change", F.col("current") - F.col("previous")).filter(F.col("change") != 0)


def suggest_tax_ids(missing: DataFrame, daybook: DataFrame, filed: DataFrame, pan_map: DataFrame) -> DataFrame:
    """Tax ids that vendors without one may have, with the number of rows that name each.

    ``missing`` lists the vendors. Evidence are the GST ids beside the vendor's name in the company's
    journal, its filed returns, and the ledger masters of other companies. Ids that contradict each
    other get a row each; a vendor without any evidence gets one row with a null ``pan``.
    """
    keys = ["entity", "name_key"]
    counts = ["in_journal", "in_returns", "in_other_books"]
    vendors = missing.select("entity", compact_key("vendor").alias("name_key")).distinct()

    def evidence(rows: DataFrame, name: str, pan: Column, source: str) -> DataFrame:
        named = rows.select("entity", compact_key(name).alias("name_key"), reco_key(pan).alias("pan"))
        known = named.filter(~F.col("pan").isin("", PAN_NOT_FOUND.upper()))
        return known.groupBy(*keys, "pan").agg(F.count(F.lit(1)).alias(source)).join(vendors, keys, "left_semi")

    journal = evidence(daybook, "ledger", resolve_pan(F.lit(None).cast("string"), "ledger_gstin"), "in_journal")
    returns = evidence(filed, "vendor", F.col("pan"), "in_returns")
    # Companies are counted per name and id first, so that vendors never meet every other company.
    masters = pan_map.filter(F.col("pan") != PAN_NOT_FOUND).select(*keys, reco_key("pan").alias("pan"))
    everywhere = masters.groupBy("name_key", "pan").agg(F.count(F.lit(1)).alias("n"))
    own = masters.withColumnRenamed("pan", "own_pan")
    others = vendors.join(own, keys, "left").join(everywhere, "name_key").select(
        *keys, "pan", (F.col("n") - F.when(F.col("own_pan") == F.col("pan"), 1).otherwise(0)).alias("in_other_books")
    ).filter(F.col("in_other_books") > 0)
    found = (
        journal.unionByName(returns, allowMissingColumns=True).unionByName(others, allowMissingColumns=True)
        .groupBy(*keys, "pan").agg(*[F.sum(c).alias(c) for c in counts])
    )
    return vendors.join(found, keys, "left").select(*keys, "pan", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])


def tax_booking_delays(calculated: DataFrame, booked: DataFrame) -> DataFrame:
    """Tax due matched with tax booked, oldest first, so that tax booked late shows as a delay.

    Both are monthly figures. A vendor's amounts due are laid end to end in month order, and so are
    those booked; where two of them overlap, the overlap is matched. Credit notes settle tax, and
    reversals reopen it. What is left over on one side has no month on the other. Windows run over a
    vendor's months, not over its lines.
    """
    vendor = reco_key("vendor").alias("vendor")
    zero = F.lit(0).cast(MONEY)
    monthly = (
        calculated.select("entity", vendor, "month", F.col("calculated").cast(MONEY).alias("c"), zero.alias("b"))
        .unionByName(booked.select("entity", vendor, "month", zero.alias("c"), F.col("booked").alias("b")))
        .groupBy("entity", "vendor", "month").agg(_money(F.sum("c")).alias("c"), _money(F.sum("b")).alias("b"))
    )
    sides = F.explode(F.array(
        F.struct(F.lit("due").alias("side"), (F.greatest("c", zero) + F.greatest(-F.col("b"), zero)).alias("amount")),
        F.struct(F.lit("paid").alias("side"), (F.greatest("b", zero) + F.greatest(-F.col("c"), zero)).alias("amount")),
    ))
    amounts = monthly.select("entity", "vendor", "month", sides.alias("s")).select("entity", "vendor", "month", "s.*")
    laid = Window.partitionBy("entity", "vendor", "side").orderBy("month")
    ends = amounts.filter(F.col("amount") > 0).withColumn("end", F.sum("amount").over(laid))

    def ending(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct("month")))

    # Between two neighbouring ends lies one stretch of a single month due and a single month booked.
    cuts = ends.groupBy("entity", "vendor", "end").agg(ending("due").alias("due"), ending("paid").alias("paid"))
    along = Window.partitionBy("entity", "vendor").orderBy("end")
    onward = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return cuts.select(
        "entity", "vendor",
        F.first("due", ignorenulls=True).over(onward)["month"].alias("due_month"),
        F.first("paid", ignorenulls=True).over(onward)["month"].alias("booked_month"),
        (F.col("end") - F.coalesce(F.lag("end").over(along), zero)).cast(MONEY).alias("amount"),
    ).withColumn("months_late", F.months_between("booked_month", "due_month").cast("int"))


def challan_coverage(tax_lines: DataFrame, without_vendor: DataFrame, filed: DataFrame) -> DataFrame:
    """Whether the deposits in the books cover the tax that filed returns claim as deposited.

    Deposits are debits of tax ledgers in vouchers that name no vendor (``without_vendor``). Claims
    without a challan number or a readable challan date stand apart, under a null month.
    """
    zero = F.lit(0).cast(MONEY)
    vouchers = without_vendor.select("entity", "voucher_key").distinct()
    deposits = tax_lines.filter(F.col("amount") < 0).join(vouchers, ["entity", "voucher_key"], "left_semi")
    has_number = ~F.coalesce(reco_key("challan_no"), F.lit("")).isin("")
    claimed_in = F.when(has_number, month_of(parse_payment_date(F.col("challan_date"))))
    both = deposits.select("entity", "month", (-F.col("amount")).alias("deposited"), zero.alias("claimed")).unionByName(
        filed.select("entity", claimed_in.alias("month"), zero.alias("deposited"), F.col("tds_deducted").alias("claimed"))
    )
    monthly = both.groupBy("entity", "month").agg(
        _money(F.sum("deposited")).alias("deposited"), _money(F.sum("claimed")).alias("claimed")
    )
    dated = F.col("month").isNotNull()
    so_far = Window.partitionBy("entity").orderBy("month")
    balance = F.sum(F.when(dated, F.col("deposited") - F.col("claimed"))).over(so_far)
    return monthly.withColumn("balance", F.when(dated, balance).cast(MONEY)).withColumn(
        "covered", F.coalesce(F.col("balance") >= 0, F.lit(False))
    )
