"""Streaming jobs for purchase-order lines and stock reports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from supplylake.catalog import PURCHASING, STOCK
from supplylake.operators.envelope import cast_cells
from supplylake.operators.trade import AVAILABLE_QTY_EXPR
from supplylake.operators.versions import get_max_row_per_key, version_order_columns
from supplylake.plans.silver import live_rows, merge_increment
from supplylake.streaming.job import StreamJob

ORDER_STATE_EXPR = """CASE
    WHEN receipt_date IS NULL THEN 'open'
    WHEN qty_ordered IS NULL OR qty_received IS NULL THEN 'unknown'
    WHEN qty_received < qty_ordered THEN 'short'
    WHEN qty_received > qty_ordered THEN 'over'
    ELSE 'complete' END"""

ALERT_LEVEL_EXPR = f"""CASE
    WHEN on_hand_qty IS NULL THEN 'unknown'
    WHEN {AVAILABLE_QTY_EXPR} > 0 THEN 'ok'
    WHEN in_transit_qty > 0 THEN 'incoming'
    ELSE 'critical' END"""


class LiveOrders(StreamJob):
    """Upsert orders, receipts and corrections into a table of current purchase-order lines."""

    sources = (PURCHASING,)

    def writer(self, cells: DataFrame) -> DataStreamWriter:
        return cells.drop("payload").writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, cells: DataFrame, batch_id: int) -> None:
        merge_increment(self.versions(PURCHASING), PURCHASING, cells, batch_id)

    def result(self) -> DataFrame:
        """Return each current order line with its ``state``: open, unknown, short, over or complete."""
        order_lines_df = live_rows(self.versions(PURCHASING), PURCHASING)
        return order_lines_df.selectExpr(
            *PURCHASING.columns, f"{ORDER_STATE_EXPR} AS state"
        )


def _get_latest_stock_reports(reports: DataFrame) -> DataFrame:
    return get_max_row_per_key(
        reports, ["product_id"], ["stock_date", *version_order_columns(STOCK)]
    )


class StockAlerts(StreamJob):
    """Maintain each product's latest stock position and record every change in its alert level.

    A late report for an earlier day is ignored; a newer version of the latest day's report replaces it.
    """

    sources = (STOCK,)

    def writer(self, cells: DataFrame) -> DataStreamWriter:
        reports = cast_cells(cells, STOCK).select("ingestion_timestamp", *STOCK.columns)
        return reports.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, reports: DataFrame, batch_id: int) -> None:
        """Upsert the stock positions and write the resulting alert changes.

        This is idempotent: a replayed batch reads the same committed merge and overwrites its own alert partition.
        """
        positions_table = self.table("positions", combine=_get_latest_stock_reports)
        positions_table.merge(
            _get_latest_stock_reports(reports.dropna(subset=STOCK.key)), batch_id
        )
        change = positions_table.last_change(["product_id"])
        alert_changes_df = (
            change.after.selectExpr(
                "product_id", "stock_date AS date_day", f"{ALERT_LEVEL_EXPR} AS alert"
            )
            .join(
                change.before.selectExpr(
                    "product_id", f"{ALERT_LEVEL_EXPR} AS previous_alert"
                ),
                "product_id",
                "left",
            )
            .filter("alert IS DISTINCT FROM previous_alert")
        )
        alert_changes_df.write.parquet(
            f"{self.folder}/alerts/batch={batch_id}", "overwrite"
        )

    def alerts(self) -> DataFrame:
        """Return every change in a product's alert level, with the ``batch`` that caused it."""
        return self.spark.read.parquet(f"{self.folder}/alerts")

    def result(self) -> DataFrame:
        """Return each product's unreserved stock on its latest reported day, with the resulting ``alert`` level."""
        positions_df = self.table("positions", combine=_get_latest_stock_reports).read()
        return positions_df.selectExpr(
            "product_id",
            "stock_date AS date_day",
            f"{AVAILABLE_QTY_EXPR} AS available",
            "in_transit_qty",
            f"{ALERT_LEVEL_EXPR} AS alert",
        )
