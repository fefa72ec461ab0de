"""Ledger classification: which withholding section each expense ledger belongs to.

Labels live in an append-only cache keyed by the normalised ledger name. A run lists the expense
ledgers of the books, looks their keys up in the cache, sends only unknown keys to a classifier in
small batches, and appends the new labels so that a rerun classifies nothing twice. The latest
cache row of a key (highest ``seq``) is its current label.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxrecon.config import CLASSIFIER_BATCH_SIZE, NO_SECTION
from taxrecon.functions import is_blank, normalize_ledger, strip
from taxrecon.operators.lines import is_expense_group
from taxrecon.operators.scan import sequence_number, stored


def cache_rows(section_labels: DataFrame) -> DataFrame:
    """Cache rows with their key (stored ``ledger_norm``, else derived) and cleaned section."""
    return section_labels.select(
        "seq",
        "ledger",
        F.coalesce(F.col("ledger_norm"), normalize_ledger("ledger")).alias("ledger_norm"),
        F.when(is_blank("tds_section"), F.lit(NO_SECTION)).otherwise(strip("tds_section")).alias("section"),
    )


def latest_section_labels(section_labels: DataFrame) -> DataFrame:
    """Current label of each cache key: the row with the highest ``seq``."""
    rows = cache_rows(section_labels).filter(F.col("ledger_norm").isNotNull())
    return (
        rows.groupBy("ledger_norm")
        .agg(F.max(F.struct("seq", "section", "ledger")).alias("w"))
        .select("ledger_norm", "w.section", "w.ledger", "w.seq")
    )


def expense_ledger_uses(daybook: DataFrame) -> DataFrame:
    """Distinct raw expense ledger names with use count and first position in the books."""
    lines = daybook.filter(is_expense_group() & F.col("ledger").isNotNull())
    return lines.groupBy("ledger").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min(F.struct("entity", "voucher_key", "line_no")).alias("first_pos"),
    ).withColumn("ledger_norm", normalize_ledger("ledger"))


def distinct_expense_ledgers(daybook: DataFrame) -> DataFrame:
    """Every distinct raw expense ledger name with its key and number of lines."""
    return expense_ledger_uses(daybook).select("ledger", "ledger_norm", "line_count")


def first_spellings(daybook: DataFrame) -> DataFrame:
    """One raw spelling per key: the first seen in (entity, voucher, line) order."""
    uses = expense_ledger_uses(daybook)
    return (
        uses.groupBy("ledger_norm")
        .agg(F.min(F.struct("first_pos", "ledger")).alias("w"), F.count(F.lit(1)).alias("spellings"))
        .select("ledger_norm", F.col("w.ledger").alias("ledger"), "spellings")
    )


def unclassified_ledgers(daybook: DataFrame, section_labels: DataFrame) -> DataFrame:
    """Keys of this run that the cache does not know (a cached ``NA`` counts as known)."""
    known = cache_rows(section_labels).select("ledger_norm").filter(F.col("ledger_norm").isNotNull()).distinct()
    return first_spellings(daybook).join(known, "ledger_norm", "left_anti").select("ledger_norm", "ledger")


def map_ledger_sections(daybook: DataFrame, section_labels: DataFrame) -> DataFrame:
    """This run's section map: every expense ledger key with its cached section or ``NA``."""
    latest = latest_section_labels(section_labels).select("ledger_norm", F.col("section").alias("__section"))
    return (
        first_spellings(daybook)
        .join(latest, "ledger_norm", "left")
        .select(
            "ledger_norm",
            "ledger",
            F.coalesce("__section", F.lit(NO_SECTION)).alias("section"),
            F.col("__section").isNotNull().alias("cached"),
        )
    )


def cache_in_use(daybook: DataFrame, section_labels: DataFrame) -> DataFrame:
    """Every cache row, marked by whether some expense line of the books has its key."""
    used = expense_ledger_uses(daybook).select("ledger_norm").distinct().withColumn("__used", F.lit(True))
    return (
        cache_rows(section_labels)
        .join(used, "ledger_norm", "left")
        .select("seq", "ledger", "ledger_norm", "section", F.coalesce("__used", F.lit(False)).alias("in_use"))
    )


def in_use_first(daybook: DataFrame, section_labels: DataFrame) -> DataFrame:
    """The cache as people read it: marked by use in these books, ledgers in use first."""
    used = cache_in_use(daybook, section_labels).where("in_use").select("ledger_norm").distinct()
    key = F.coalesce(F.col("ledger_norm"), normalize_ledger("ledger"))
    rows = section_labels.withColumn("__key", key).join(used.select(F.col("ledger_norm").alias("__key"), F.lit("Yes").alias("__used")), "__key", "left")
    rows = rows.withColumn("in_use", F.coalesce("__used", F.lit("No")))
    return rows.select(section_labels.columns).orderBy(F.desc("in_use"), "seq")


def classification_coverage(daybook: DataFrame, section_labels: DataFrame) -> DataFrame:
    """One row: keys of this run, keys in the cache, and run keys still to classify."""
    run = expense_ledger_uses(daybook).select("ledger_norm").distinct().withColumn("__run", F.lit(True))
    cache = (
        cache_rows(section_labels).select("ledger_norm").filter(F.col("ledger_norm").isNotNull())
        .distinct().withColumn("__cache", F.lit(True))
    )
    both = run.join(cache, "ledger_norm", "full_outer")
    return both.agg(
        F.count(F.when(F.col("__run"), F.lit(1))).alias("run_keys"),
        F.count(F.when(F.col("__cache"), F.lit(1))).alias("cache_keys"),
        F.count(F.when(F.col("__run") & F.col("__cache").isNull(), F.lit(1))).alias("to_classify"),
    )


def _parse_one(text: object) -> dict | None:
    """A reply as a name-to-section dict, or None unless it is exactly one JSON object of strings."""
    if not isinstance(text, str):
        return None
    try:
        value = json.loads(text.strip())
    except ValueError:
        return None
    if not isinstance(value, dict) or not all(isinstance(v, str) for v in value.values()):
        return None
    return value


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def parse_reply(replies: pd.Series) -> pd.Series:
    """Vectorised reply parser; NULL for fenced, truncated or otherwise malformed replies."""
    return replies.map(_parse_one)


def parse_classifier_replies(label_replies: DataFrame) -> DataFrame:
    """One row per requested name of each reply batch: its section, or why there is none.

    ``status`` is ``failed`` when the reply is missing or malformed, ``missing`` when it parses
    but lacks the name, else ``ok``. Names the classifier returned without being asked are ignored.
    """
    parsed = label_replies.select(
        "batch_id", "received_at", "requested", parse_reply(F.col("reply")).alias("__labels")
    )
    names = parsed.select(
        "batch_id", "received_at", "__labels", F.posexplode("requested").alias("position", "ledger")
    )
    value = F.element_at(F.col("__labels"), F.col("ledger"))
    has_name = F.coalesce(F.map_contains_key(F.col("__labels"), F.col("ledger")), F.lit(False))
    return names.select(
        "batch_id",
        "ledger",
        F.when(F.col("__labels").isNotNull() & has_name, value).alias("section"),
        F.when(F.col("__labels").isNull(), F.lit("failed"))
        .when(~has_name, F.lit("missing"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        "position",
        "received_at",
    )


REPLY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("requested", T.ArrayType(T.StringType())),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

Classifier = Callable[[list[str]], str]


def _call_batches(classifier: Classifier, interval: float) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for batch_id, names in zip(pdf["batch_id"], pdf["requested"]):
                names = [str(n) for n in names]
                time.sleep(interval)
                try:
                    reply, error = classifier(names), None
                except Exception as exc:
                    reply, error = None, f"{type(exc).__name__}: {exc}"
                rows.append((int(batch_id), names, reply, error, datetime.now()))
            yield pd.DataFrame(rows, columns=["batch_id", "requested", "reply", "error", "received_at"])

    return run


def request_batches(unclassified: DataFrame, batch_size: int = CLASSIFIER_BATCH_SIZE) -> DataFrame:
    """Group names to classify into batches of ``batch_size`` in key order, numbered from 0."""
    numbered = sequence_number(unclassified, [], ["ledger_norm"], "__n")
    return (
        numbered.withColumn("batch_id", F.floor((F.col("__n") - 1) / batch_size).cast("long"))
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(F.struct("__n", "ledger")))["ledger"].alias("requested"))
    )


def classify_batches(
    batches: DataFrame, classifier: Classifier, parallelism: int | None = None, seconds_per_call: float = 0
) -> DataFrame:
    """Call ``classifier`` once per batch inside the executors; failures become rows.

    ``parallelism`` caps how many calls run at once (one per partition), and all of them together
    make at most one call in ``seconds_per_call``. Write the result before
    using it twice, so that paid calls are never repeated by a recomputation.
    """
    n = parallelism or int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return batches.repartition(n, "batch_id").mapInPandas(_call_batches(classifier, n * seconds_per_call), REPLY_SCHEMA)


def classify_unmapped_ledgers(
    daybook: DataFrame,
    section_labels: DataFrame,
    classifier: Classifier,
    batch_size: int = CLASSIFIER_BATCH_SIZE,
    parallelism: int | None = None,
) -> DataFrame:
    """Classify the uncached expense ledger names: one row per name with its section or failure."""
    batches = request_batches(unclassified_ledgers(daybook, section_labels), batch_size)
    replies = classify_batches(batches, classifier, parallelism)
    return parse_classifier_replies(replies).select("batch_id", "ledger", "section", "status")


def new_cache_rows(daybook: DataFrame, section_labels: DataFrame, parsed_replies: DataFrame) -> DataFrame:
    """Labels to append: one per uncached expense ledger key that some reply labelled.

    Among several labels of a key the latest reply wins, then the higher batch, then the earlier
    name in the request. ``seq`` continues above every existing one.
    """
    ok = parsed_replies.filter(F.col("status") == "ok").withColumn("ledger_norm", normalize_ledger("ledger"))
    best = ok.groupBy("ledger_norm").agg(
        F.max(
            F.struct(
                F.col("received_at"), F.col("batch_id"), (-F.col("position")).alias("p"),
                F.col("ledger"), F.col("section"),
            )
        ).alias("w")
    )
    # Stored with their names, as the steps below would otherwise each work out the key of every journal line.
    todo = stored(unclassified_ledgers(daybook, section_labels), "unclassified-ledgers").select("ledger_norm")
    fresh = best.join(todo, "ledger_norm", "left_semi").select(
        F.col("w.ledger").alias("ledger"),
        F.col("w.section").alias("tds_section"),
        F.lit("Yes").alias("in_use"),
        "ledger_norm",
    )
    top = section_labels.agg(F.max("seq")).first()[0]
    start = int(top) if top is not None else 0
    numbered = sequence_number(fresh, [], ["ledger_norm"], "__n")
    return numbered.select(
        "ledger", "tds_section", "in_use", "ledger_norm", (F.col("__n") + F.lit(start)).cast("long").alias("seq")
    )


def update_section_cache(daybook: DataFrame, section_labels: DataFrame, parsed_replies: DataFrame) -> DataFrame:
    """The cache with the new labels appended; existing rows are unchanged."""
    old = section_labels.select("ledger", "tds_section", "in_use", "ledger_norm", "seq")
    return old.unionByName(new_cache_rows(daybook, section_labels, parsed_replies))


# Keywords of ledger names and the section they suggest, for classifying without a model.
# Checked in this order; the first keyword found in the lower-cased name decides.
KEYWORD_SECTIONS = (
    ("salary", "192"),
    ("remuneration", "192"),
    ("purchase", "194Q"),
    ("rent", "194I"),
    ("commission", "194H"),
    ("brokerage", "194H"),
    ("interest", "194A"),
    ("insurance", "194D"),
    ("fee", "194J"),
    ("consult", "194J"),
    ("professional", "194J"),
    ("technical", "194J"),
    ("audit", "194J"),
    ("freight", "194C"),
    ("transport", "194C"),
    ("labour", "194C"),
    ("contract", "194C"),
    ("job work", "194C"),
    ("carriage", "194C"),
)


def keyword_classifier(names: list[str]) -> str:
    """Offline classifier: a JSON reply mapping each name to a section by keyword, else ``NA``."""
    out = {}
    for name in names:
        low = name.lower()
        out[name] = next((sec for word, sec in KEYWORD_SECTIONS if word in low), NO_SECTION)
    return json.dumps(out)
