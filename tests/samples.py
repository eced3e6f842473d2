"""Builders for small test inputs. All ids, names and comment texts are synthetic."""

import csv
import json
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplylake.catalog import FEEDS, PURCHASING, SOURCES, Source
from supplylake.operators.envelope import LANDING_COLUMNS
from supplylake.sources.extracts import extract_schema
from supplylake.sources.run_log import RUN_LOG_SCHEMA
from supplylake.sources.tables import SUPPLIED_SCHEMAS

SCHEMAS = {
    source.extract: extract_schema(source) for source in SOURCES
} | SUPPLIED_SCHEMAS
SCHEMAS["run_log"] = RUN_LOG_SCHEMA


def monday_of_week(week: int) -> date:
    return date(2025, 1, 6) + timedelta(weeks=week)


def load(week: int, hours_later: int = 6) -> dict:
    """Return the landing columns for a batch whose partition date is the given week's Monday."""
    ingested_at = datetime.combine(monday_of_week(week), time()) + timedelta(
        hours=hours_later
    )
    return {
        "batch_id": f"weekly-{week}",
        "partition_date": monday_of_week(week),
        "ingestion_timestamp": ingested_at,
    }


FIRST, SECOND, THIRD = map(load, range(3))


def make_product(product_id, at=FIRST, **cells) -> dict:
    defaults = {
        "product_name": "Bolt",
        "category": "tools",
        "is_active": "True",
        "pro_currency": "EUR",
        "base_cost": "6",
    }
    return {"product_id": product_id, **defaults, **cells, **at}


def make_sale(sales_id, product_id="1", at=FIRST, **cells) -> dict:
    defaults = {
        "channel_id": "web",
        "order_date": "2025-01-03",
        "qty": "1",
        "unit_price": "10",
        "sale_currency": "EUR",
    }
    return {
        "sales_id": sales_id,
        "product_id": product_id,
        "customer_id": "c1",
        **defaults,
        **cells,
        **at,
    }


def make_purchase(po_line_id, product_id="1", at=FIRST, **cells) -> dict:
    defaults = {
        "supplier_id": "s1",
        "route_id": "sea",
        "order_date": "2025-01-01",
        "qty_ordered": "10",
        "unit_cost": "5",
    }
    return {
        "po_line_id": po_line_id,
        "product_id": product_id,
        "purch_currency": "EUR",
        **defaults,
        **cells,
        **at,
    }


def make_receipt(po_line_id, receipt_date, product_id="1", **cells) -> dict:
    return (
        make_purchase(
            po_line_id, product_id, receipt_date=receipt_date, qty_received="10"
        )
        | cells
    )


def make_stock(product_id, day, on_hand_qty, at=FIRST, **cells) -> dict:
    return {
        "product_id": product_id,
        "date": day,
        "on_hand_qty": on_hand_qty,
        **cells,
        **at,
    }


def make_bronze_row(
    source_name: str, record_id, payload: str, at=FIRST, record_timestamp=None
) -> dict:
    envelope = {
        "source_name": source_name,
        "source_record_id": record_id,
        "record_timestamp": record_timestamp,
    }
    return {
        **envelope,
        **at,
        "partition_date": str(at["partition_date"]),
        "payload": payload,
    }


def make_video(video_id, at=FIRST, **fields) -> dict:
    defaults = {
        "video_id": video_id,
        "topic_id": "t1",
        "published_at": "2025-01-02T10:00:00Z",
        "view_count": "5",
    }
    return make_bronze_row("videos", video_id, json.dumps(defaults | fields), at)


def make_comment(
    comment_id, text, at=FIRST, published=datetime(2025, 1, 2, 12), **fields
) -> dict:
    defaults = {
        "comment_id": comment_id,
        "video_id": "v1",
        "topic_id": "t1",
        "published_at": f"{published.isoformat()}Z",
    }
    return make_bronze_row(
        "comments",
        comment_id,
        json.dumps({**defaults, "text": text, **fields}),
        at,
        published,
    )


def make_search_response(response_id: int, topic_id, *video_ids, at=FIRST) -> dict:
    items = [{"id": {"videoId": video_id}} for video_id in video_ids]
    return {"response_id": response_id, "topic_id": topic_id, "items": items, **at}


def make_video_response(response_id: int, *video_ids, at=FIRST, views="5") -> dict:
    snippet = {
        "channelTitle": "Channel",
        "title": "Title",
        "publishedAt": "2025-01-02T10:00:00Z",
    }
    statistics = {"statistics": {"viewCount": views}} if views else {}
    items = [
        {"id": video_id, "snippet": snippet, **statistics} for video_id in video_ids
    ]
    return {"response_id": response_id, "items": items, **at}


def make_comment_response(
    response_id: int, video_id, *comment_ids, at=FIRST, error=None
) -> dict:
    """Build a comment API response. A comment id of None produces a thread without a top-level comment."""
    snippet = {
        "textDisplay": "nice",
        "likeCount": "2",
        "publishedAt": "2025-01-02T12:00:00Z",
    }
    items = [
        {
            "snippet": {
                "topLevelComment": comment_id and {"id": comment_id, "snippet": snippet}
            }
        }
        for comment_id in comment_ids
    ]
    return {
        "response_id": response_id,
        "video_id": video_id,
        "error": error,
        "items": items,
        **at,
    }


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def write_csv(path: Path, source: Source, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(
            file, source.field_names, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)


def write_responses(
    folder: Path, topics: list[str], searches=(), videos=(), comments=()
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    lines = [
        "topic_id,query,language",
        *(f"{topic},query {index},en" for index, topic in enumerate(topics)),
    ]
    (folder / "search_topics.csv").write_text("\n".join(lines) + "\n")
    for name, responses in {
        "search": searches,
        "video": videos,
        "comment": comments,
    }.items():
        (folder / f"{name}_responses").mkdir(exist_ok=True)
        text = "".join(
            json.dumps(response, default=lambda value: value.isoformat()) + "\n"
            for response in responses
        )
        (folder / f"{name}_responses" / "landed.json").write_text(text)


# Synthetic values and payloads, deliberately corrupted for the tests.
EDGE_CASE_NUMBERS = ("3.0", " 4", "2.5", "-2.5", "7e0", "0.1235", "0", "-1", "")
UNPARSEABLE_VALUES = ("n/a", "12,50", "2025-02-30", "2025-3-1", "1e30", "\t3", " ")
EXTREME_VALUES = {
    "integer": ("2147483647", "-2147483648"),
    "date": ("0001-01-01", "1582-10-10", "9999-12-31"),
    "text": ("a\rb", "\n", " ", '\\"', "\uffff", "😀", "a|b", "NULL"),
}
MALFORMED_PAYLOADS = (
    '{"topic_id": "t',
    "[1, 2]",
    "null",
    "{}",
    '{"topic_id": "t1"} x',
    '{"topic_id": "t1", "text": }',
)

NON_NULLABLE_COLUMNS = {
    *LANDING_COLUMNS,
    "line_no",
    "response_id",
    "video_id",
    "payload",
    "source_name",
}
NON_NULLABLE_COLUMNS |= {
    "job_name",
    "run_id",
    "task_id",
    "end_time",
    "status",
    "records_processed",
    "records_failed",
}


def make_dirty_tables(data_dir: Path) -> dict[str, list[dict]]:
    """Read the tables in data_dir and inject nulls, duplicates, conflicts, malformed and extreme values, and key skew.

    The skew assigns a third of the sales and purchasing rows to a single product.
    """
    rng = Random(7)
    tables = {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for rows in tables.values():
        nullable_columns = [
            column for column in rows[0] if column not in NON_NULLABLE_COLUMNS
        ]
        if "response_id" not in rows[0] and "line_no" not in rows[0]:
            for row in rng.choices(rows, k=len(rows) // 5):
                column = rng.choice(nullable_columns)
                rows += [dict(row), row | {column: rng.choice(rows)[column]}]
        for row in rows:
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.03}
            )

    skewed_product_id = next(
        row["product_id"] for row in tables["stock_feed"] if row["product_id"]
    )
    for row in tables["sales_feed"][::3] + tables["purchasing_feed"][::3]:
        row["product_id"] = skewed_product_id
    for source in FEEDS:
        rows = tables[source.extract]
        for field in source.typed_fields:
            edge_cases = (
                EDGE_CASE_NUMBERS
                if field.type.name in ("integer", "decimal")
                else ("",)
            )
            for row in rng.choices(rows, k=len(rows) // 30):
                row[field.name] = rng.choice(
                    edge_cases + UNPARSEABLE_VALUES
                    if source is PURCHASING
                    else edge_cases
                )
    for row, payload in zip(
        rng.sample(tables["market_bronze"], 3 * len(MALFORMED_PAYLOADS)),
        3 * MALFORMED_PAYLOADS,
    ):
        row["payload"] = payload
    tables["market_bronze"].append(make_bronze_row("playlists", "p1", "{}"))
    for source in FEEDS:
        for field in source.fields:
            for value in 2 * EXTREME_VALUES.get(field.type.name, ()):
                rng.choice(tables[source.extract])[field.name] = value
    return tables
