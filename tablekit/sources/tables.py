"""Reading the retail tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``.  The declared
schemas below are the contract of the loaders: ``read_declared`` refuses
files whose columns or types differ instead of silently casting or padding
them with NULLs.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablekit.sources.storage import Files

# Declared schemas of the retail tables, as Spark DDL.
DECLARED_SCHEMAS: dict[str, str] = {
    "categories": "category_id int, parent_id int, category_name string, depth int",
    "shops": (
        "shop_id int, shop_name string, shop_type string, region_code string, "
        "opened_on date, closed_on date"
    ),
    "amount_bands": "band_name string, lo_amount decimal(18,2), hi_amount decimal(18,2)",
    "members": (
        "member_id bigint, login_id string, member_name string, grade string, "
        "birth_date date, region_code string, email string, phone string, status string, "
        "joined_at timestamp_ntz, updated_at timestamp_ntz, row_version int"
    ),
    "member_history": (
        "change_id bigint, member_id bigint, changed_at timestamp_ntz, grade string, "
        "status string, region_code string, credit_limit decimal(18,2), source string, "
        "loaded_at timestamp_ntz"
    ),
    "goods": (
        "goods_id bigint, goods_name string, category_id int, brand string, "
        "list_price decimal(12,2), size_code string, created_on date, is_active boolean, "
        "description string"
    ),
    "goods_prices": (
        "goods_id bigint, valid_from timestamp_ntz, price decimal(12,2), "
        "price_type string, entered_by string"
    ),
    "purchases": (
        "order_id bigint, member_id bigint, shop_id int, ordered_at timestamp_ntz, "
        "order_date date, status string, channel string, pay_method string, "
        "total_amount decimal(18,2), coupon_code string, memo string, "
        "loaded_at timestamp_ntz, row_version int"
    ),
    "purchase_lines": (
        "order_id bigint, line_no int, goods_id bigint, qty int, unit_price decimal(12,2), "
        "discount_rate double, line_amount decimal(18,2), line_status string, "
        "shipped_at timestamp_ntz"
    ),
    "purchase_changes": (
        "change_seq bigint, order_id bigint, op string, changed_at timestamp_ntz, "
        "status string, member_id bigint, amount_text string, expected_version int, "
        "ext_ref string, batch_id int, arrived_at timestamp_ntz"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(DECLARED_SCHEMAS[name])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a dataset folder as stored."""
    return spark.read.parquet(table_path(base, name))


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared columns and types."""


def check_schema(df: DataFrame, expected: StructType, what: str = "input") -> DataFrame:
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{what}: stored schema {got} differs from declared {want}")
    return df


def files_by_schema(spark: SparkSession, path: str) -> dict[str, str]:
    """One file for each schema found in the footers of the Parquet files below ``path``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def stored_schema(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    files = [name for name, _, _ in Files(spark, path).list_files(path)]
    with ThreadPool(16) as pool:
        return dict(zip(pool.map(stored_schema, files), files))


def read_declared(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet files and fail unless they hold exactly ``schema``.

    Every file is checked, as Spark fills columns that only some files lack with
    NULL.  Only file footers are inspected; the rows are read by the returned DataFrame.
    """
    expected = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = check_schema(spark.read.parquet(path), expected, path)
    for file in files_by_schema(spark, path).values():
        in_folders = {folder.split("=")[0] for folder in file.split("/")[:-1] if "=" in folder}
        check_schema(spark.read.parquet(file).drop(*in_folders), StructType([f for f in expected if f.name not in in_folders]), file)
    return rows


def load_tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}
