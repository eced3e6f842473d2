"""Gold star schema: two dimensions and five facts, each a projection of a silver table or the generated calendar."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import (
    COMMENTS,
    PRODUCT,
    PURCHASING,
    SALES,
    STOCK,
    VIDEOS,
    Source,
)
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import date_parts
from supplylake.functions.money import NET_REVENUE, TOTAL_COST


@dataclass(frozen=True)
class GoldTable:
    """Gold table definition: select expressions over a silver source, a date expression and a control total column."""

    name: str
    source: Source | None
    columns: tuple[str, ...]
    day: str
    control_column: str

    def build(
        self, spark: SparkSession, read_silver: Callable[[Source], DataFrame]
    ) -> DataFrame:
        """Build the table, using ``read_silver`` to get the current rows of its source."""
        source_df = read_silver(self.source) if self.source else build_calendar(spark)
        return source_df.selectExpr(*self.columns)


def build_calendar(
    spark: SparkSession,
    start_date: date = date(2025, 1, 1),
    end_date: date = date(2027, 12, 31),
) -> DataFrame:
    """Build a calendar with one row per day from ``start_date`` to ``end_date``, inclusive."""
    day_offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return day_offsets_df.selectExpr(
        f"date_add(DATE'{start_date}', int(id)) AS date_day"
    ).select("date_day", *aliased_exprs(**date_parts("date_day")))


DIM_PRODUCT = GoldTable(
    "dim_product", PRODUCT, ("*",), "CAST(NULL AS DATE)", "base_price"
)
DIM_DATE = GoldTable("dim_date", None, ("*",), "date_day", "day_of_week")
FACT_SALES = GoldTable(
    "fact_sales",
    SALES,
    ("*", f"{NET_REVENUE} AS net_revenue"),
    "order_date",
    "net_revenue",
)
FACT_PURCHASING = GoldTable(
    "fact_purchasing",
    PURCHASING,
    ("* EXCEPT (purch_currency)", f"{TOTAL_COST} AS total_cost"),
    "order_date",
    "total_cost",
)
FACT_DAILY_STOCK = GoldTable(
    "fact_daily_stock",
    STOCK,
    ("product_id", "stock_date AS date_day", *STOCK.attributes),
    "date_day",
    "on_hand_qty",
)
FACT_VIDEOS = GoldTable(
    "fact_videos", VIDEOS, ("*",), "date(published_at)", "view_count"
)
FACT_COMMENTS = GoldTable(
    "fact_comments", COMMENTS, ("*",), "date(published_at)", "like_count"
)

GOLD_TABLES = (
    DIM_PRODUCT,
    DIM_DATE,
    FACT_SALES,
    FACT_PURCHASING,
    FACT_DAILY_STOCK,
    FACT_VIDEOS,
    FACT_COMMENTS,
)
GOLD_TABLES_BY_NAME = {table.name: table for table in GOLD_TABLES}
