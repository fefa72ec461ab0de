"""Booked tax per entity, month and vendor, kept current while journal files stream in.

Late vouchers change months that were already reported, and a voucher's lines may arrive in
different files, so totals cannot simply be appended. The stream keeps the lines it has seen, cut
into ranges of each company's voucher numbers. These are given in entry order, so the vouchers of one
delivery lie in few ranges, and a delivery of one company touches nothing of another. Each micro-batch

1. adds its lines to those of the ranges it touches, and writes these ranges anew;
2. works out the booked tax of the same ranges and writes it, summed by month and vendor; and
3. commits a new list of ranges, each with the folder that now holds it.

Ranges that a batch does not touch are neither read nor written. The current totals are the sums of
all ranges. The list is committed last and under the batch's number: a batch repeated after a crash
finds its work committed or redoes it into a fresh folder, so restarts neither lose nor repeat input.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from taxrecon.operators.booked import booked_by_month, booked_tax_postings
from taxrecon.sinks.versioned import read_current, read_version, write_version
from taxrecon.sources.schemas import DAYBOOK_LINES, MONEY
from taxrecon.streaming.ingest import line_stream

VOUCHERS_PER_RANGE = 100_000

# The journal columns that decide how a voucher books tax.
LINES = T.StructType(
    [
        DAYBOOK_LINES[name]
        for name in ("entity", "voucher_key", "line_no", "txn_date", "voucher_type", "ledger", "amount", "ledger_group")
    ]
)
TOTALS = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("booked", MONEY),
        T.StructField("postings", T.LongType()),
    ]
)
RANGES = T.StructType([T.StructField("voucher_range", T.StringType()), T.StructField("folder", T.StringType())])
PARTIAL_TOTALS = T.StructType([*TOTALS.fields, *reversed(RANGES.fields)])


@dataclass(frozen=True)
class BookedStreamPaths:
    landing: str
    store: str
    checkpoint: str

    @property
    def ranges(self) -> str:
        return f"{self.store}/ranges"


def voucher_range(vouchers_per_range: int) -> Column:
    """Name of the range that holds a line's voucher: a hash of the company, then the range's number.

    Names are safe in paths. Companies with equal hashes would only share their folders.
    """
    number = F.floor(F.col("voucher_key") / vouchers_per_range).cast("long")
    return F.concat_ws("_", F.hex(F.xxhash64("entity")), number.cast("string"))


def _lines_of(spark: SparkSession, ranges: DataFrame) -> DataFrame:
    """The lines of the listed ranges; the driver handles one path per range."""
    folders = [f"{r['folder']}/lines/voucher_range={r['voucher_range']}" for r in ranges.collect()]
    return spark.read.schema(LINES).parquet(*folders) if folders else spark.createDataFrame([], LINES)


def _apply_batch(paths: BookedStreamPaths, vouchers_per_range: int):
    in_range = voucher_range(vouchers_per_range)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if read_version(spark, paths.ranges, batch_id, RANGES) is not None:
            return
        known = spark.createDataFrame([], RANGES)
        if batch_id > 0:
            known = read_version(spark, paths.ranges, batch_id - 1, RANGES)
            if known is None:
                raise FileNotFoundError(f"{paths.ranges} lacks batch {batch_id - 1}, which the checkpoint counts as done")
        # A line without a voucher number belongs to no voucher and books no tax.
        lines = batch.where("voucher_key IS NOT NULL").select(LINES.names)
        touched = lines.select(in_range.alias("voucher_range")).distinct()
        earlier = _lines_of(spark, known.join(touched, "voucher_range", "left_semi"))

        folder = f"{paths.store}/batches/{batch_id:08d}-{uuid.uuid4().hex}"
        merged = earlier.unionByName(lines).withColumn("voucher_range", in_range)
        merged.hint("rebalance", "voucher_range").write.partitionBy("voucher_range").parquet(f"{folder}/lines")
        stored = spark.read.schema(T.StructType([*LINES.fields, RANGES["voucher_range"]])).parquet(f"{folder}/lines")
        postings = booked_tax_postings(stored).withColumn("voucher_range", in_range)
        booked_by_month(postings, "voucher_range").withColumn("folder", F.lit(folder)).write.parquet(f"{folder}/totals")

        moved = stored.select("voucher_range").distinct().withColumn("folder", F.lit(folder))
        kept = known.join(moved, "voucher_range", "left_anti")
        write_version(kept.unionByName(moved).coalesce(1), paths.ranges, batch_id)

    return run


def start_booked_stream(
    spark: SparkSession,
    paths: BookedStreamPaths,
    *,
    available_now: bool = True,
    files_per_batch: int | None = None,
    vouchers_per_range: int = VOUCHERS_PER_RANGE,
) -> StreamingQuery:
    """Start the query; restart with the same ``paths`` to resume from its checkpoint.

    ``vouchers_per_range`` must stay the same for the life of a store. Smaller ranges make a batch
    rewrite less, and the list of ranges longer.
    """
    apply = _apply_batch(paths, vouchers_per_range)
    w = line_stream(spark, paths.landing, files_per_batch).writeStream.foreachBatch(apply).option(
        "checkpointLocation", paths.checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_totals(spark: SparkSession, paths: BookedStreamPaths) -> DataFrame:
    """Booked tax by entity, month and vendor after the last committed batch."""
    ranges = read_current(spark, paths.ranges, RANGES)
    folders = [f"{r['folder']}/totals" for r in ranges.select("folder").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], TOTALS)
    found = spark.read.schema(PARTIAL_TOTALS).parquet(*folders)
    # A folder may also hold ranges that later batches wrote anew.
    partial = found.join(ranges, ["voucher_range", "folder"], "left_semi")
    return partial.groupBy("entity", "month", "vendor").agg(
        F.sum("booked").cast(MONEY).alias("booked"), F.sum("postings").alias("postings")
    )
