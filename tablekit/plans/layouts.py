"""Layout, partitioning and bulk-load jobs.

Each job has a library form that takes explicit target paths, and a form
taking (session, tables folder) that writes under a fresh folder of the
shared job area and returns the table read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablekit.operators import layout as lo
from tablekit.operators import partitions as pt
from tablekit.plans.common import LINE_COLUMNS, PURCHASE_COLUMNS, Tables, ts
from tablekit.sources import sinks
from tablekit.sources.storage import job_dir, stored_layout
from tablekit.sources.tables import declared_schema, read_declared, table_path


def _with(schema: StructType, name: str, dtype) -> StructType:
    return StructType([*schema.fields, StructField(name, dtype, True)])


def _read_partitioned(spark: SparkSession, path: str, table: str, part: str, dtype) -> DataFrame:
    """Read a table partitioned by ``part`` with its declared column types."""
    base = declared_schema(table)
    if part in base.fieldNames():
        schema = StructType([f for f in base.fields if f.name != part] + [base[part]])
    else:
        schema = _with(base, part, dtype)
    return spark.read.schema(schema).parquet(path)


# --- cancel stale orders in a status-partitioned table ----------------------


def cancel_stale_orders(spark: SparkSession, target: str, cutoff: str = "2024-06-01 00:00:00") -> DataFrame:
    """Orders still ORDERED before ``cutoff`` become CANCELLED (version + 1),
    rewriting only the ORDERED and CANCELLED partitions."""
    pred = (F.col("status") == "ORDERED") & (F.col("ordered_at") < ts(cutoff))
    pt.update_partitions(
        spark, target, "status", pred,
        {"status": F.lit("CANCELLED"), "row_version": F.col("row_version") + 1},
    )
    return _read_partitioned(spark, target, "purchases", "status", None).select(*PURCHASE_COLUMNS)


def cancel_stale_orders_partitioned(spark: SparkSession, base: str) -> DataFrame:
    target = job_dir(spark, "orders_by_status")
    pt.write_partitioned(Tables(spark, base).purchases, target, "status", keys=["order_id"])
    return cancel_stale_orders(spark, target)


CANCEL_STALE_ORDERS_PARTITIONED_SQL = """
SELECT order_id, member_id, shop_id, ordered_at, order_date,
       CASE WHEN status = 'ORDERED' AND ordered_at < TIMESTAMP '2024-06-01 00:00:00' THEN 'CANCELLED' ELSE status END AS status,
       channel, pay_method, total_amount, coupon_code, memo, loaded_at,
       CASE WHEN status = 'ORDERED' AND ordered_at < TIMESTAMP '2024-06-01 00:00:00' THEN row_version + 1 ELSE row_version END AS row_version
FROM purchases
"""

# --- clustered, bucketed and covering layouts -------------------------------


LINES_BY_GOODS = ["goods_id", "order_id", "line_no"]


def layout_lines_clustered(spark: SparkSession, base: str) -> DataFrame:
    """Order lines rewritten in non-overlapping (goods_id, order_id, line_no) ranges."""
    target = job_dir(spark, "lines_by_goods")
    lo.write_sorted(Tables(spark, base).purchase_lines, target, LINES_BY_GOODS, rows_per_file=500_000)
    # Which files a range of goods needs, for those who plan reads or checks.
    lo.file_key_ranges(spark, target, "goods_id").write.parquet(f"{target}._ranges")
    return spark.read.parquet(target).select(*LINE_COLUMNS)


LAYOUT_LINES_CLUSTERED_SQL = "SELECT * FROM purchase_lines"


def refresh_lines_by_goods(spark: SparkSession, target: str, lines: DataFrame, removed: DataFrame) -> DataFrame:
    """Add new order ``lines`` to the goods-clustered copy and take out those of
    ``removed`` orders, rewriting only the files that change."""
    lo.refresh_sorted(spark, target, LINES_BY_GOODS, lines, removed)
    return spark.read.schema(declared_schema("purchase_lines")).parquet(target).select(*LINE_COLUMNS)


TWO_WAY_FILES = 64


def layout_orders_two_way(spark: SparkSession, base: str) -> DataFrame:
    """Orders stored once for searches by date and by member: each skips most files."""
    target, orders = job_dir(spark, "orders_two_way"), Tables(spark, base).purchases
    lo.write_grid(orders, target, "order_date", "member_id", max(TWO_WAY_FILES, orders.count() // 500_000))
    # Which files a date or a member needs, for those who plan reads or checks.
    lo.file_bounds(spark, target, ["order_date", "member_id"]).write.parquet(f"{target}._ranges")
    return spark.read.schema(declared_schema("purchases")).parquet(target)


LAYOUT_ORDERS_TWO_WAY_SQL = "SELECT * FROM purchases"


def _bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def by_member(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A table stored in buckets of member_id, written once and used until its source changes.

    Tables with the same number of buckets join in place.
    """
    rows, buckets = getattr(Tables(spark, base), table), _bucket_count(spark)
    build = lambda folder: lo.write_buckets(rows, folder, ["member_id"], buckets)
    stored = stored_layout(spark, f"{table}_by_member_{buckets}", table_path(base, table), build)
    return lo.open_buckets(spark, stored, rows.schema, ["member_id"], buckets)


def layout_cocluster_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders joined to members through co-bucketed tables: no shuffle on either side."""
    p = by_member(spark, base, "purchases").select("order_id", "member_id", "total_amount")
    m = by_member(spark, base, "members").select("member_id", "login_id")
    # A merge join reads both bucketed sides in place; a broadcast would ignore the buckets.
    return p.join(m.hint("merge"), "member_id").select("order_id", "member_id", "login_id", "total_amount")


LAYOUT_COCLUSTER_ORDERS_SQL = """
SELECT p.order_id, p.member_id, m.login_id, p.total_amount FROM purchases p JOIN members m ON m.member_id = p.member_id
"""


def member_totals_bucketed(spark: SparkSession, base: str) -> DataFrame:
    """Orders and spend per member, grouped on the bucket key without a shuffle."""
    return by_member(spark, base, "purchases").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").cast("decimal(28,2)").alias("spend")
    )


MEMBER_TOTALS_BUCKETED_SQL = """
SELECT member_id, count(*) AS n_orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS spend FROM purchases GROUP BY member_id
"""

COVERING_KEYS = ["member_id", "ordered_at"]


def build_covering(spark: SparkSession, base: str, target: str) -> None:
    lo.write_covering(Tables(spark, base).purchases, target, COVERING_KEYS, "order_id", ["status", "total_amount"])


def layout_covering_member_date(spark: SparkSession, base: str) -> DataFrame:
    """Narrow copy of orders sorted on (member_id, ordered_at, order_id)."""
    target = job_dir(spark, "covering_member_date")
    build_covering(spark, base, target)
    return spark.read.parquet(target).select("member_id", "ordered_at", "order_id", "status", "total_amount")


LAYOUT_COVERING_MEMBER_DATE_SQL = "SELECT member_id, ordered_at, order_id, status, total_amount FROM purchases"


def member_orders_from_copy(spark: SparkSession, copy: str, member_id: int, lo_ts: str, hi_ts: str) -> DataFrame:
    """A member's orders in [lo_ts, hi_ts) answered from the covering copy alone."""
    c = spark.read.parquet(copy)
    return c.where(
        (F.col("member_id") == member_id) & (F.col("ordered_at") >= ts(lo_ts)) & (F.col("ordered_at") < ts(hi_ts))
    ).select("member_id", "ordered_at", "order_id", "total_amount")


def covering_member_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Half a year of one member's orders, from the stored covering copy."""
    build = lambda folder: build_covering(spark, base, folder)
    target = stored_layout(spark, "covering_member_date", table_path(base, "purchases"), build)
    return member_orders_from_copy(spark, target, 1, "2024-01-01 00:00:00", "2024-07-01 00:00:00")


COVERING_MEMBER_LOOKUP_SQL = """
SELECT member_id, ordered_at, order_id, total_amount FROM purchases
WHERE member_id = 1 AND ordered_at >= TIMESTAMP '2024-01-01 00:00:00' AND ordered_at < TIMESTAMP '2024-07-01 00:00:00'
"""


def purchases_skip_scan(spark: SparkSession, base: str) -> DataFrame:
    """Members 1 to 5000 across every status, on orders partitioned by status
    and sorted by member inside each partition: the range is checked against
    each partition's row-group statistics, the leading key left free."""
    orders = Tables(spark, base).purchases
    build = lambda folder: pt.write_partitioned(orders, folder, "status", keys=["member_id", "order_id"])
    target = stored_layout(spark, "orders_status_member", table_path(base, "purchases"), build)
    t = _read_partitioned(spark, target, "purchases", "status", None)
    return t.where(F.col("member_id").between(1, 5000)).select("status", "member_id", "order_id", "total_amount")


PURCHASES_SKIP_SCAN_SQL = """
SELECT status, member_id, order_id, total_amount FROM purchases WHERE member_id BETWEEN 1 AND 5000
"""

# --- partitioning schemes ----------------------------------------------------

AMOUNT_BOUNDS = [0, 10000, 100000, 1000000]


def partition_orders_by_amount_range(spark: SparkSession, base: str) -> DataFrame:
    """Orders partitioned by half-open amount ranges with an overflow partition."""
    target = job_dir(spark, "orders_by_amount")
    label = pt.range_label("total_amount", AMOUNT_BOUNDS, ["p1", "p2", "p3"], "p0", "p_max", "p_null")
    p = Tables(spark, base).purchases.select("order_id", "total_amount")
    pt.write_partitioned(p, target, "part_label", label, keys=["order_id"])
    return spark.read.schema("order_id bigint, total_amount decimal(18,2), part_label string").parquet(target)


PARTITION_ORDERS_BY_AMOUNT_RANGE_SQL = """
SELECT order_id, total_amount,
       CASE WHEN total_amount IS NULL THEN 'p_null' WHEN total_amount < 0 THEN 'p0'
            WHEN total_amount < 10000 THEN 'p1' WHEN total_amount < 100000 THEN 'p2'
            WHEN total_amount < 1000000 THEN 'p3' ELSE 'p_max' END AS part_label
FROM purchases
"""


def partition_orders_by_channel_list(spark: SparkSession, base: str) -> DataFrame:
    """Orders partitioned by channel lists, everything else in 'other'."""
    target = job_dir(spark, "orders_by_channel")
    label = pt.list_label("channel", {"online": ["WEB", "APP"], "offline": ["STORE", "CALL"]}, "other")
    p = Tables(spark, base).purchases.select("order_id", "channel")
    pt.write_partitioned(p, target, "part_label", label, keys=["order_id"])
    return spark.read.schema("order_id bigint, channel string, part_label string").parquet(target)


PARTITION_ORDERS_BY_CHANNEL_LIST_SQL = """
SELECT order_id, channel,
       CASE WHEN channel IN ('WEB', 'APP') THEN 'online' WHEN channel IN ('STORE', 'CALL') THEN 'offline' ELSE 'other' END AS part_label
FROM purchases
"""


def partition_lines_by_hash(spark: SparkSession, base: str, n: int = 16) -> DataFrame:
    """Order lines spread over 16 hash partitions of order_id."""
    target = job_dir(spark, "lines_by_hash")
    pt.write_partitioned(Tables(spark, base).purchase_lines, target, "bucket", pt.hash_bucket(["order_id"], n), keys=["order_id"])
    return spark.read.parquet(target).select(*LINE_COLUMNS)


PARTITION_LINES_BY_HASH_SQL = "SELECT * FROM purchase_lines"


def changes_of_reference(spark: SparkSession, base: str, ext_ref: str | None = None) -> DataFrame:
    """All changes received for one external reference, by default the greatest.

    The feed is stored in the order of arrival, where references are scattered;
    Bloom filters spare the lookup the parts without it.
    """
    write = lambda folder: lo.write_searchable(Tables(spark, base).purchase_changes, folder, ["ext_ref"])
    stored = spark.read.parquet(stored_layout(spark, "changes_by_reference", table_path(base, "purchase_changes"), write))
    wanted = ext_ref if ext_ref is not None else stored.agg(F.max("ext_ref")).first()[0]
    return stored.where(F.col("ext_ref") == F.lit(wanted).cast("string"))


CHANGES_OF_REFERENCE_SQL = """
SELECT * FROM purchase_changes WHERE ext_ref = (SELECT max(ext_ref) FROM purchase_changes)
"""

# --- loads -------------------------------------------------------------------


def load_month_partitioned(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load order-header files (declared schema enforced) into a table
    partitioned by order month; rerunning replaces, never duplicates."""
    rows = read_declared(spark, source, declared_schema("purchases"))
    rows = rows.withColumn("order_month", F.trunc("order_date", "month"))
    # Range-partition on (month, order) so big months spread over many tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = rows.repartitionByRange(n, F.col("order_month").asc_nulls_last(), F.col("order_id").asc_nulls_last())
    sinks.publish_table(spark, out, target, partition_by="order_month")
    return read_month_table(spark, target)


def read_month_table(spark: SparkSession, target: str) -> DataFrame:
    from pyspark.sql.types import DateType

    t = _read_partitioned(spark, target, "purchases", "order_month", DateType())
    return t.select(*PURCHASE_COLUMNS, "order_month")


def load_purchases_partitioned(spark: SparkSession, base: str) -> DataFrame:
    return load_month_partitioned(spark, table_path(base, "purchases"), job_dir(spark, "orders_by_month"))


LOAD_PURCHASES_PARTITIONED_SQL = """
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM purchases
"""


def month_partition_read(spark: SparkSession, base: str, month: dt.date = dt.date(2024, 11, 1)) -> DataFrame:
    """One month of orders from the month-partitioned table; the filter on the
    partition column prunes every other month's folder."""
    source = table_path(base, "purchases")
    target = stored_layout(spark, "orders_by_month", source, lambda folder: load_month_partitioned(spark, source, folder))
    nxt = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
    t = read_month_table(spark, target)
    return t.where(
        (F.col("order_month") == F.lit(month)) & (F.col("order_date") >= F.lit(month)) & (F.col("order_date") < F.lit(nxt))
    ).select(*PURCHASE_COLUMNS)


MONTH_PARTITION_READ_SQL = """
SELECT * FROM purchases WHERE order_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
"""


def compact_orders(spark: SparkSession, target: str, rows_per_file: int = 200_000) -> DataFrame:
    """Merge the small files that appends leave in the month-partitioned
    table; months that are compact keep their files."""
    pt.compact_partitions(spark, target, "order_month", rows_per_file)
    return read_month_table(spark, target)


def purge_before(spark: SparkSession, target: str, cutoff: dt.date) -> DataFrame:
    """Delete orders before ``cutoff`` from the month-partitioned table."""
    pt.delete_partitions(spark, target, "order_month", F.col("order_date") < F.lit(cutoff))
    return read_month_table(spark, target)


def purge_old_partitions(spark: SparkSession, base: str) -> DataFrame:
    target = job_dir(spark, "orders_by_month")
    load_month_partitioned(spark, table_path(base, "purchases"), target)
    return purge_before(spark, target, dt.date(2023, 4, 15))


PURGE_OLD_PARTITIONS_SQL = """
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM purchases WHERE order_date >= DATE '2023-04-15'
"""

RELOAD_DAYS = [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)]


def reload_days(spark: SparkSession, target: str, batch: DataFrame, days: list[dt.date]) -> DataFrame:
    """Make ``batch`` the whole content of ``days`` in the day-partitioned table."""
    pt.load_partitions(spark, batch, target, "order_date", mode="replace", replace=days)
    return _read_partitioned(spark, target, "purchases", "order_date", None).select(*PURCHASE_COLUMNS)


def reload_order_days(spark: SparkSession, base: str) -> DataFrame:
    """Replace three days of the day-partitioned order table with their app orders."""
    target = job_dir(spark, "orders_by_day")
    p = Tables(spark, base).purchases
    pt.write_partitioned(p, target, "order_date", keys=["order_id"])
    batch = p.where(F.col("order_date").isin(RELOAD_DAYS) & (F.col("channel") == "APP"))
    return reload_days(spark, target, batch, RELOAD_DAYS)


RELOAD_ORDER_DAYS_SQL = """
SELECT * FROM purchases
WHERE order_date NOT IN (DATE '2024-03-01', DATE '2024-03-02', DATE '2024-03-03')
   OR (order_date IN (DATE '2024-03-01', DATE '2024-03-02', DATE '2024-03-03') AND channel = 'APP')
"""


def write_lines_capped_files(spark: SparkSession, base: str) -> DataFrame:
    """Order lines written by 8 writers with at most 200,000 rows per file."""
    target = job_dir(spark, "lines_capped")
    sinks.write_parallel(Tables(spark, base).purchase_lines, target, 8, 200_000)
    return spark.read.parquet(target).select(*LINE_COLUMNS)


WRITE_LINES_CAPPED_FILES_SQL = "SELECT * FROM purchase_lines"


def append_purchase_batches(spark: SparkSession, base: str) -> DataFrame:
    """Orders appended in two load batches; the first batch's files stay as written."""
    target = job_dir(spark, "orders_appended")
    p = Tables(spark, base).purchases
    cut = ts("2024-01-01 00:00:00")
    sinks.append(p.where(F.col("ordered_at") < cut), target)
    sinks.append(p.where(~(F.col("ordered_at") < cut) | F.col("ordered_at").isNull()), target)
    return spark.read.schema(declared_schema("purchases")).parquet(target)


APPEND_PURCHASE_BATCHES_SQL = "SELECT * FROM purchases"


# --- how much a clustered layout saves -----------------------------------------

PRUNING_FILES = 16


def file_pruning(spark: SparkSession, layouts: dict[str, str], key: str, ranges: DataFrame) -> DataFrame:
    """Per stored layout and key range: files whose [min, max] of ``key`` meet
    the range (those a filtered scan must open), the rows in them, and the rows
    that match.  ``ranges`` has columns range_name, lo, hi (inclusive)."""
    out = None
    for name, path in layouts.items():
        files = lo.file_key_ranges(spark, path, key)
        total = files.agg(F.count(F.lit(1)).alias("files_total"))
        hit = (F.col("min_key") <= F.col("hi")) & (F.col("max_key") >= F.col("lo"))
        per = (
            files.crossJoin(F.broadcast(ranges))
            .groupBy("range_name")
            .agg(F.count_if(hit).alias("files_read"), F.sum(F.when(hit, F.col("n_rows")).otherwise(0)).alias("rows_read"))
        )
        rows = spark.read.parquet(path).select(key)
        matching = (
            rows.crossJoin(F.broadcast(ranges))
            .where(F.col(key).between(F.col("lo"), F.col("hi")))
            .groupBy("range_name")
            .agg(F.count(F.lit(1)).alias("rows_matching"))
        )
        part = (
            per.join(matching, "range_name", "left")
            .crossJoin(F.broadcast(total))
            .select(
                F.lit(name).alias("layout"), "range_name", F.col("files_total").cast("bigint"),
                F.col("files_read").cast("bigint"), F.col("rows_read").cast("bigint"),
                F.coalesce("rows_matching", F.lit(0)).cast("bigint").alias("rows_matching"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def layout_file_pruning_report(spark: SparkSession, base: str) -> DataFrame:
    """Files and rows a goods_id range scan must read on order lines written as
    they arrive versus clustered on (goods_id, order_id, line_no), for a narrow,
    a medium and a wide range of goods ids (1%, 10% and 50% of the id span)."""
    lines = Tables(spark, base).purchase_lines
    folder = job_dir(spark, "lines_pruning")
    sinks.write_parallel(lines, f"{folder}/as_loaded", PRUNING_FILES)
    lo.write_sorted(lines, f"{folder}/clustered", ["goods_id", "order_id", "line_no"], files=PRUNING_FILES)
    span = lines.agg(F.min("goods_id").alias("g0"), F.max("goods_id").alias("g1"))
    width = F.col("g1") - F.col("g0")
    ranges = span.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(label).alias("range_name"),
                        F.col("g0").alias("lo"),
                        (F.col("g0") + F.floor(width * F.lit(share))).cast("bigint").alias("hi"),
                    )
                    for label, share in (("narrow", 0.01), ("medium", 0.1), ("wide", 0.5))
                ]
            )
        )
    )
    return file_pruning(spark, {"as_loaded": f"{folder}/as_loaded", "clustered": f"{folder}/clustered"}, "goods_id", ranges)
