"""Raw tables as the loader lands them: one table per extract, nothing cleaned.

Every table is read with a declared schema, so a drifting source fails loudly
instead of silently changing types. Ids, zip codes and time values stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.errors import AnalysisException


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampType()

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S), ("_loaded_at", T),
    ),
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S),
        ("customer_zip_code_prefix", S), ("customer_city", S), ("customer_state", S),
    ),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D), ("_loaded_at", T),
    ),
    "raw_order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ),
    "raw_order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S),
        ("product_name_lenght", L), ("product_description_lenght", L),
        ("product_photos_qty", L), ("product_weight_g", D), ("product_length_cm", D),
        ("product_height_cm", D), ("product_width_cm", D),
    ),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S),
    ),
    "raw_category_translation": _schema(
        ("product_category_name", S), ("category_english", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The declared key of each raw table, as the loader configuration names it.
# Items and payments legitimately repeat their order id.
RAW_KEYS: dict[str, str] = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_order_items": "order_id",
    "raw_order_payments": "order_id",
    "raw_order_reviews": "review_id",
    "raw_products": "product_id",
    "raw_sellers": "seller_id",
}


def stream_path(path: str) -> str:
    """A path the streaming file source accepts for a table file or folder.

    The file source takes a plain path as its partition base, which fails for
    a single file; a one-alternative glob ``{name}`` matches exactly the same
    path and leaves the base at the parent folder. Globs pass unchanged.
    """
    if any(ch in path for ch in "{}[]*?"):
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table with the columns and types that its files have.

    For profiles, which should show columns that were added or changed type. Times
    stored without a zone are read as UTC timestamps, as in ``read_raw``. A
    declared column that the files lack is an error.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    missing = [c for c in RAW_SCHEMAS[name].names if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks its declared columns {', '.join(missing)}")
    zoneless = [f.name for f in df.schema if f.dataType == TimestampNTZType()]
    return df.withColumns({c: df[c].cast("timestamp") for c in zoneless})


def try_read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The raw table, or None when it has not been landed."""
    try:
        df = read_raw(spark, base_dir, name)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


class RawTables:
    """The raw tables of one landing folder, read lazily on first use.

    ``tables`` may supply some or all raw tables as DataFrames (for example
    tables read from a catalog); the rest are read from ``base_dir``.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str | None, tables: dict[str, DataFrame] | None = None
    ):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.base_dir is None:
                raise KeyError(f"raw table {name} was not supplied and there is no landing folder")
            self._cache[name] = read_raw(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or f"raw_{name}" not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[f"raw_{name}"]
