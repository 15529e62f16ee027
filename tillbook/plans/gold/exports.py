"""Export each account's orders and order lines as monthly CSV files, with a manifest of control totals."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.clock import utc_date
from tillbook.functions.money import dollars
from tillbook.operators.rows import union_all
from tillbook.plans.gold.views import CLEAN_TABLES, build_views
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse, find_table, read_table

_MANIFEST_TABLE = "export_manifest"
_CENTS_COLUMNS = (
    "subtotal",
    "tax_amount",
    "tip_amount",
    "total_amount",
    "unit_price",
    "total_price",
)
_EXPORT_PARTITION_COLUMNS = ["account_id", "month_start"]
# Dataset -> (source view, column to sum for the manifest, column whose distinct values are counted).
_DATASETS = {
    "orders": ("ai_orders", "total_amount", "location_name"),
    "order_items": ("ai_order_items", "total_price", "item_name"),
}
# RFC 4180 quoting. Null is written as an empty field, and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0null\0"}


def _map_orders_to_accounts(locations: DataFrame, orders: DataFrame) -> DataFrame:
    month = F.trunc(utc_date("created_at"), "month").alias("month_start")
    order_months = orders.select("order_id", "location_id", month)
    return order_months.join(
        locations.select("location_id", "account_id"), "location_id"
    ).drop("location_id")


def _export_dataset(warehouse: Warehouse, dataset: str, rows: DataFrame) -> DataFrame:
    """Write a dataset to a new directory, then read the files back to compute control totals."""
    _, amount_column, name_column = _DATASETS[dataset]
    rows = rows.withColumns(
        {column: dollars(column) for column in _CENTS_COLUMNS if column in rows.columns}
    )
    # Rebalance to limit the file count per account and month while still splitting skewed partitions across tasks.
    writer = (
        rows.hint("rebalance", *_EXPORT_PARTITION_COLUMNS)
        .write.partitionBy(*_EXPORT_PARTITION_COLUMNS)
        .options(**_CSV_OPTIONS)
    )
    export_path = warehouse.table(f"exported_{dataset}").write_files(writer.csv).path
    exported = (
        warehouse.spark.read.schema(rows.schema)
        .options(**_CSV_READ_OPTIONS)
        .csv(export_path)
    )
    partition_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    return (
        exported.withColumn("folder", partition_dir)
        .groupBy(*_EXPORT_PARTITION_COLUMNS, F.lit(dataset).alias("dataset"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum(amount_column).cast("decimal(18,2)").alias("amount_dollars"),
            F.count_distinct(name_column).alias("name_count"),
            F.max("folder").alias("folder"),
        )
    )


def _account_filter(account_id: str | None) -> Column:
    return F.lit(True) if account_id is None else F.col("account_id") == account_id


def export_owner_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account_id: str | None = None,
) -> DataFrame:
    """Export both views for one or all accounts, with amounts in dollars, and return the control totals.

    Each dataset is partitioned by account and UTC month. The ``export_manifest`` table records the totals and the
    current partition directories. Re-exporting an account replaces all of its manifest entries.
    """
    warehouse = Warehouse(spark, output_dir)
    tables = {name: read_table(spark, data_dir, name) for name in CLEAN_TABLES}
    tables["pos_locations"] = tables["pos_locations"].filter(
        _account_filter(account_id)
    )
    views = build_views(tables)
    order_accounts = _map_orders_to_accounts(
        tables["pos_locations"], tables["pos_orders"]
    )
    datasets = {dataset: views[view] for dataset, (view, *_) in _DATASETS.items()}
    exports = {
        name: df.join(order_accounts, "order_id").select(
            *df.columns, *_EXPORT_PARTITION_COLUMNS
        )
        for name, df in datasets.items()
    }
    entries = run_concurrently(
        spark,
        *(
            partial(_export_dataset, warehouse, name, df)
            for name, df in exports.items()
        ),
    )
    if (
        existing_manifest := find_table(spark, warehouse.root, _MANIFEST_TABLE)
    ) is not None:
        entries.append(existing_manifest.filter(~_account_filter(account_id)))
    return (
        warehouse.replace(_MANIFEST_TABLE, union_all(entries))
        .filter(_account_filter(account_id))
        .drop("folder")
    )
