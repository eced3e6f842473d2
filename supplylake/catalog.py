"""Definitions of the six sources. Each drives its source's ingestion, type casting, deduplication and audits."""

from dataclasses import dataclass

from supplylake.functions.cells import (
    BOOLEAN,
    COUNT,
    DATE,
    DECIMAL,
    INTEGER,
    TEXT,
    TIME,
    CellType,
)
from supplylake.functions.columns import quoted
from supplylake.functions.text import has_content


@dataclass(frozen=True)
class Field:
    """A source column or payload field, with its type and an optional column name to use after casting."""

    name: str
    type: CellType = TEXT
    renamed: str | None = None

    @property
    def column(self) -> str:
        return self.renamed or self.name

    @property
    def value(self) -> str:
        return self.type.read(quoted(self.name))

    @property
    def unreadable(self) -> str:
        return self.type.unreadable(quoted(self.name))


@dataclass(frozen=True)
class Source:
    """The schema, key and deduplication rules of a data source.

    Attributes:
        name: the ``source_name`` of its bronze rows.
        extract: the table in an extract directory that holds its history.
        fields: its fields, in tie-breaking order for versions with the same ingestion time.
        id_fields: the fields that make up the record key.
        time_field: the event time field; if unset, the ingestion time is used.
        has_key: SQL predicate; rows that fail it are dropped before deduplication.
        is_live: SQL predicate; if the latest version fails it, the record is deleted with no fallback to older ones.
    """

    name: str
    extract: str
    fields: tuple[Field, ...]
    id_fields: tuple[str, ...]
    time_field: str | None = None
    has_key: str = "true"
    is_live: str = "true"

    def field(self, name: str) -> Field:
        return next(field for field in self.fields if field.name == name)

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def typed_fields(self) -> list[Field]:
        return [field for field in self.fields if field.type is not TEXT]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def key(self) -> list[str]:
        return [self.field(name).column for name in self.id_fields]

    @property
    def attributes(self) -> list[str]:
        return [column for column in self.columns if column not in self.key]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{quoted(name)} STRING" for name in self.field_names)


PRODUCT = Source(
    name="product",
    extract="product_feed",
    fields=(
        Field("product_id"),
        Field("product_code"),
        Field("product_name"),
        Field("category"),
        Field("uom"),
        Field("is_active", BOOLEAN),
        Field("pro_currency", renamed="currency"),
        Field("base_price", DECIMAL),
        Field("base_cost", DECIMAL),
        Field("holding_cost_rate", DECIMAL),
    ),
    id_fields=("product_id",),
    has_key="product_id IS NOT NULL",
)

PURCHASING = Source(
    name="purchasing",
    extract="purchasing_feed",
    fields=(
        Field("po_line_id"),
        Field("product_id"),
        Field("supplier_id"),
        Field("route_id"),
        Field("order_date", DATE),
        Field("receipt_date", DATE),
        Field("qty_ordered", INTEGER),
        Field("qty_received", INTEGER),
        Field("unit_cost", DECIMAL),
        Field("purch_currency"),
    ),
    id_fields=("po_line_id",),
    time_field="order_date",
    is_live="product_id IS NOT NULL",
)

SALES = Source(
    name="sales",
    extract="sales_feed",
    fields=(
        Field("sales_id"),
        Field("product_id"),
        Field("customer_id"),
        Field("channel_id"),
        Field("order_date", DATE),
        Field("qty", INTEGER),
        Field("unit_price", DECIMAL),
        Field("discount_rate", DECIMAL),
        Field("sale_currency"),
    ),
    id_fields=("sales_id",),
    time_field="order_date",
    is_live="product_id IS NOT NULL",
)

STOCK = Source(
    name="daily_stock",
    extract="stock_feed",
    fields=(
        Field("product_id"),
        Field("date", DATE, renamed="stock_date"),
        Field("on_hand_qty", INTEGER),
        Field("in_transit_qty", INTEGER),
        Field("reserved_qty", INTEGER),
    ),
    id_fields=("product_id", "date"),
    time_field="date",
    has_key="product_id IS NOT NULL",
)

VIDEOS = Source(
    name="videos",
    extract="market_bronze",
    fields=(
        Field("video_id"),
        Field("topic_id"),
        Field("query", renamed="search_query"),
        Field("channel_title"),
        Field("title", renamed="video_title"),
        Field("published_at", TIME),
        Field("view_count", COUNT),
        Field("like_count", COUNT),
        Field("comment_count", COUNT),
    ),
    id_fields=("video_id",),
    time_field="published_at",
    has_key="video_id IS NOT NULL",
)

COMMENTS = Source(
    name="comments",
    extract="market_bronze",
    fields=(
        Field("comment_id"),
        Field("video_id"),
        Field("topic_id"),
        Field("text", renamed="comment_text"),
        Field("like_count", COUNT),
        Field("published_at", TIME),
    ),
    id_fields=("comment_id",),
    time_field="published_at",
    has_key="comment_id IS NOT NULL",
    is_live=has_content("comment_text"),
)

FEEDS = (PRODUCT, PURCHASING, SALES, STOCK)
MARKET = (VIDEOS, COMMENTS)
SOURCES = FEEDS + MARKET
