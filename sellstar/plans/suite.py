"""The project's declared data checks over the staged and mart models.

62 checks: 23 not-null, 8 unique, 4 relationship and 27 expectation checks.
Each is graded pass, warn or error; a warning-only failure does not fail a
run.

Evaluation is shared: every row rule (not-null, bounds, sets, lengths,
patterns) of one model becomes a ``count_if`` in a single aggregation over
that model, which also takes its row count and means. The remaining checks
(keys, references, schema types) are one-row counts; references are looked up
once per key, not per row. All results are unioned and computed as
one Spark job whose output is one row per check.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.operators import quality as Q
from sellstar.plans.check_jobs import ORDER_STATUSES, PAYMENT_TYPES
from sellstar.plans.model_jobs import build_star_schema_models
from sellstar.plans.models import STAGING_MODELS


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    test: str
    severity: str = "error"
    # a row rule: TRUE marks a violating row (NULL does not)
    violation: Callable[[], Column] | None = None
    # a table rule: an aggregate that is FALSE if the model fails
    holds: Callable[[DataFrame], Column] | None = None
    # any other check: its violations from the models
    violations: Callable[[dict[str, DataFrame]], DataFrame] | None = None
    # a column of ``violations`` that says for how many rows each one stands
    weight: str | None = None


def _not_null(model: str, col: str) -> Check:
    return Check(model, col, "not_null", violation=lambda: F.col(col).isNull())


def _unique(model: str, col: str) -> Check:
    return Check(model, col, "unique", violations=lambda m: Q.unique(m[model], col))


def _between(model: str, col: str, lo=None, hi=None, strictly=False, severity="error") -> Check:
    return Check(
        model, col, "expect_column_values_to_be_between", severity,
        violation=lambda: ~Q.between(F.col(col), lo, hi, strictly),
    )


def _in_set(model: str, col: str, values: list) -> Check:
    return Check(
        model, col, "expect_column_values_to_be_in_set",
        violation=lambda: F.col(col).isNull() | ~F.col(col).isin(values),
    )


def _length(model: str, col: str, n: int) -> Check:
    return Check(
        model, col, "expect_column_value_lengths_to_equal",
        violation=lambda: F.length(col) != n,
    )


def _regex(model: str, col: str, pattern: str) -> Check:
    return Check(
        model, col, "expect_column_values_to_match_regex",
        violation=lambda: ~F.col(col).rlike(pattern),
    )


def _of_type(model: str, col: str, typ: str) -> Check:
    return Check(
        model, col, "expect_column_values_to_be_of_type",
        violations=lambda m: Q.schema_rules(m[model], [("type", (col, typ))]),
    )


def _row_count(model: str, lo, hi) -> Check:
    test = "expect_table_row_count_to_equal" if lo == hi else "expect_table_row_count_to_be_between"
    return Check(model, "", test, holds=lambda _: F.count("*").between(lo, hi))


def _relationship(model: str, col: str, parent: str, field: str) -> Check:
    return Check(
        model, col, "relationships",
        violations=lambda m: Q.relationships(
            m[model].groupBy(col).agg(F.count("*").alias("n_rows")), col, m[parent], field
        ),
        weight="n_rows",
    )


LOG = logging.getLogger("sellstar.quality")

EIGHT_DIGITS = r"^[0-9]{8}$"

PROJECT_SUITE: list[Check] = [
    _not_null("stg_customers", "customer_id"),
    _not_null("stg_customers", "customer_unique_id"),
    _not_null("stg_orders", "order_id"),
    _unique("stg_orders", "order_id"),
    _of_type("stg_orders", "order_id", "string"),
    _not_null("stg_orders", "customer_id"),
    _in_set("stg_orders", "order_status", ORDER_STATUSES),
    _of_type("stg_orders", "order_purchase_timestamp", "timestamp"),
    _not_null("stg_order_items", "order_id"),
    _not_null("stg_order_items", "product_id"),
    _not_null("stg_order_items", "seller_id"),
    _between("stg_order_items", "price", 0, None, strictly=True),
    _between("stg_order_items", "freight_value", 0, None),
    _not_null("stg_payments", "order_id"),
    _not_null("stg_payments", "payment_value"),
    _between("stg_payments", "payment_value", 0, 100000),
    _in_set("stg_payments", "payment_type", PAYMENT_TYPES),
    _between("stg_payments", "payment_installments", 0, 24),
    _not_null("stg_products", "product_id"),
    _unique("stg_products", "product_id"),
    _between("stg_products", "product_weight_g", 0, None, strictly=True, severity="warn"),
    _not_null("stg_sellers", "seller_id"),
    _unique("stg_sellers", "seller_id"),
    _not_null("stg_reviews", "review_id"),
    _not_null("stg_reviews", "order_id"),
    _between("stg_reviews", "review_score", 1, 5),
    _row_count("dim_customers", 90000, 110000),
    _not_null("dim_customers", "customer_key"),
    _unique("dim_customers", "customer_key"),
    _length("dim_customers", "customer_state", 2),
    _not_null("dim_products", "product_key"),
    _unique("dim_products", "product_key"),
    _row_count("dim_sellers", 3000, 4000),
    _not_null("dim_sellers", "seller_key"),
    _unique("dim_sellers", "seller_key"),
    _length("dim_sellers", "seller_state", 2),
    _row_count("dim_date", 1096, 1096),
    _not_null("dim_date", "date_key"),
    _unique("dim_date", "date_key"),
    _length("dim_date", "date_key", 8),
    _regex("dim_date", "date_key", EIGHT_DIGITS),
    _between("dim_date", "month", 1, 12),
    _between("dim_date", "quarter", 1, 4),
    _between("dim_date", "day_of_week", 1, 7),
    _row_count("fact_orders", 100000, 130000),
    _not_null("fact_orders", "order_item_sk"),
    _unique("fact_orders", "order_item_sk"),
    _not_null("fact_orders", "order_key"),
    _not_null("fact_orders", "customer_key"),
    _relationship("fact_orders", "customer_key", "dim_customers", "customer_key"),
    _not_null("fact_orders", "product_key"),
    _relationship("fact_orders", "product_key", "dim_products", "product_key"),
    _not_null("fact_orders", "seller_key"),
    _relationship("fact_orders", "seller_key", "dim_sellers", "seller_key"),
    _not_null("fact_orders", "date_key"),
    _relationship("fact_orders", "date_key", "dim_date", "date_key"),
    _regex("fact_orders", "date_key", EIGHT_DIGITS),
    _between("fact_orders", "price", 0, None, strictly=True),
    Check(
        "fact_orders", "price", "expect_column_mean_to_be_between",
        holds=lambda fact: Q.column_stat(fact, "price", "mean").between(50, 200),
    ),
    _between("fact_orders", "freight_value", 0, None),
    _between("fact_orders", "total_sale_amount", 0, None, strictly=True),
    _between("fact_orders", "freight_percentage", 0, 1),
]


def evaluate(
    models: dict[str, DataFrame], checks: list[Check], select: list[str] | None = None
) -> DataFrame:
    """Failures per check, graded; one row per check in declaration order.

    ``select`` limits the run to the checks of the named models.
    """
    if select is not None:
        checks = [c for c in checks if c.model in set(select)]
    spark = next(iter(models.values())).sparkSession
    parts: list[DataFrame] = []
    by_model: dict[str, list[tuple[int, Check]]] = {}
    for i, c in enumerate(checks):
        if c.violations is None:
            by_model.setdefault(c.model, []).append((i, c))
        else:
            parts.append(
                c.violations(models)
                .agg(F.coalesce(F.sum(c.weight or F.lit(1)), F.lit(0)).alias("failures"))
                .select(F.lit(i).alias("idx"), "failures")
            )
    for model, rules in by_model.items():
        df = models[model]
        counts = df.agg(*[
            (F.count_if(c.violation()) if c.violation else F.when(~c.holds(df), 1).otherwise(0).cast("bigint")).alias(f"c{i}")
            for i, c in rules
        ])
        pairs = F.array(
            *[F.struct(F.lit(i).alias("idx"), F.col(f"c{i}").alias("failures")) for i, _ in rules]
        )
        parts.append(counts.select(F.explode(pairs).alias("p")).select("p.idx", "p.failures"))
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    meta = spark.createDataFrame(
        [(i, c.model, c.column, c.test, c.severity) for i, c in enumerate(checks)],
        "idx int, model string, column string, test string, severity string",
    )
    return (
        meta.join(F.broadcast(failures), "idx")
        .select(
            "idx",
            "model",
            "column",
            "test",
            F.col("failures").cast("bigint").alias("failures"),
            "severity",
            F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")).alias("status"),
        )
        .orderBy("idx")
        .drop("idx")
    )


def suite_models(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Staging views (lazy) and the stored marts of a fresh star-schema build."""
    m, stored = build_star_schema_models(spark, base_dir)
    models = {name: m.model(name) for name in STAGING_MODELS}
    models.update(stored)
    return models


def run_quality_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the models, evaluate the project's 62 checks and report the run.

    The result is one row per check (62 rows), so it is computed once and
    the number of error and warning checks is logged, as a warning if there
    are errors; a warning-only failure does not count as an error.
    """
    results = evaluate(suite_models(spark, base_dir), PROJECT_SUITE)
    rows = results.collect()
    errors = sum(1 for r in rows if r["status"] == "error")
    warnings = sum(1 for r in rows if r["status"] == "warn")
    LOG.log(
        logging.WARNING if errors else logging.INFO,
        "quality suite: %d checks, %d passed, %d warnings, %d errors",
        len(rows), len(rows) - errors - warnings, warnings, errors,
    )
    return spark.createDataFrame(rows, results.schema)


def error_count(results: DataFrame) -> int:
    """Number of checks that failed with error severity (warnings excluded)."""
    return results.where(F.col("status") == "error").count()
