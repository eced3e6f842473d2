"""Streaming jobs for sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from supplylake.catalog import SALES, STOCK
from supplylake.frames import cached
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.money import NET_REVENUE
from supplylake.operators.envelope import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    cast_cells,
    where_parsed,
)
from supplylake.operators.series import union_by_name
from supplylake.plans.silver import merge_increment
from supplylake.streaming.job import StreamJob, prune_to_matching_months

REVENUE_GROUP_KEY = ["order_date", "channel_id", "sale_currency"]
PRODUCT_DAY_KEY = ["product_id", "order_date"]


class SalesLanding(StreamJob):
    """Append incoming sales rows to a bronze table. The file sink's commit log guarantees exactly-once writes."""

    sources = (SALES,)

    def writer(self, cells: DataFrame) -> DataStreamWriter:
        sink = (
            cells.selectExpr(*ENVELOPE_COLUMNS)
            .writeStream.format("parquet")
            .partitionBy("partition_date")
        )
        return sink.option("path", f"{self.folder}/bronze_sales")

    def bronze(self) -> DataFrame:
        return (
            self.spark.read.schema(ENVELOPE_SCHEMA)
            .parquet(f"{self.folder}/bronze_sales")
            .selectExpr(*ENVELOPE_COLUMNS)
        )

    def result(self) -> DataFrame:
        """Return the row count, null and distinct ID counts, and order date range for each stored load."""
        return (
            self.bronze()
            .groupBy("partition_date", "ingestion_timestamp")
            .agg(
                *aliased_exprs(
                    row_count="count(*)",
                    null_ids="count_if(source_record_id IS NULL)",
                    distinct_ids="count(DISTINCT source_record_id)",
                    first_record="min(record_timestamp)",
                    last_record="max(record_timestamp)",
                )
            )
        )


def _compute_revenue_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Return each live version's contribution to its group's totals, or its retraction if ``sign`` is -1."""
    return versions_df.filter(SALES.is_live).selectExpr(
        *REVENUE_GROUP_KEY,
        f"{sign}L AS lines",
        f"{sign}L * coalesce(qty, 0) AS units",
        f"{sign} * coalesce({NET_REVENUE}, 0) AS net_revenue",
    )


def _sum_revenue(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(*REVENUE_GROUP_KEY).agg(
        *aliased_exprs(
            lines="sum(lines)", units="sum(units)", net_revenue="sum(net_revenue)"
        )
    )


class DailyRevenue(StreamJob):
    """Maintain revenue per day, channel and currency. A correction retracts the line's previous contribution."""

    sources = (SALES,)

    def writer(self, cells: DataFrame) -> DataStreamWriter:
        return cells.drop("payload").writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, cells: DataFrame, batch_id: int) -> None:
        """Upsert the sales lines and update the totals.

        Deltas are derived from the committed merge, so a failure between the two table writes loses no data.
        """
        sales_table = self.versions(SALES)
        merge_increment(sales_table, SALES, cells, batch_id)
        change = sales_table.last_change(SALES.key)
        deltas_df = _sum_revenue(
            _compute_revenue_deltas(change.after, 1).union(
                _compute_revenue_deltas(change.before, -1)
            )
        )
        self.table("totals", combine=_sum_revenue).merge(deltas_df, batch_id)

    def result(self) -> DataFrame:
        """Return line count, units and net revenue for each order date, channel and currency with a current sale."""
        return self.table("totals", combine=_sum_revenue).read().filter("lines > 0")


class SalesWithoutStock(StreamJob):
    """Flag orders placed on a day that any stock report shows ending out of stock. Corrections never retract a flag.

    Either side can arrive arbitrarily late, so both are persisted. New orders are joined with all stockout days in
    the same months, and new stockout days with previous orders only, so each flag is emitted exactly once. These are
    batch joins, so adaptive query execution can split partitions skewed by a hot product and day.
    """

    sources = (SALES, STOCK)

    def writer(self, sales_df: DataFrame, stock_df: DataFrame) -> DataStreamWriter:
        orders_df = where_parsed(cast_cells(sales_df, SALES), "qty > 0").selectExpr(
            "true AS sold", "sales_id", *PRODUCT_DAY_KEY
        )
        stockouts_df = where_parsed(
            cast_cells(stock_df, STOCK), "on_hand_qty <= 0"
        ).selectExpr("false AS sold", "product_id", "stock_date AS order_date")
        return union_by_name(orders_df, stockouts_df).writeStream.foreachBatch(
            self.apply_batch
        )

    def apply_batch(self, events_df: DataFrame, batch_id: int) -> None:
        with cached(events_df):
            orders_df, stockouts_df = events_df.filter("sold").drop(
                "sold"
            ), events_df.filter("NOT sold").select(*PRODUCT_DAY_KEY)
            previous_orders_df, orders_df = self.remember(
                "orders", orders_df, "order_date", batch_id
            )
            previous_stockouts_df, stockouts_df = self.remember(
                "out_days", stockouts_df, "order_date", batch_id
            )
        flags_df = union_by_name(
            orders_df.join(
                prune_to_matching_months(
                    previous_stockouts_df.union(stockouts_df), orders_df
                ),
                PRODUCT_DAY_KEY,
                "left_semi",
            ),
            prune_to_matching_months(previous_orders_df, stockouts_df).join(
                stockouts_df, PRODUCT_DAY_KEY, "left_semi"
            ),
        )
        self.table("flags").merge(
            flags_df.select("sales_id", *PRODUCT_DAY_KEY), batch_id
        )

    def result(self) -> DataFrame:
        """Return one row per flagged sale, product and order date."""
        return self.table("flags").read()
