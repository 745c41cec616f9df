"""Builders for small test tables. All people, addresses and agencies in the tests are fictional."""

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsync.schemas import MAPPED_JSON_NAMES, TABLE_SCHEMAS

DAY = date(2020, 12, 21)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def morning_after(posted_day: date) -> datetime:
    return datetime.combine(posted_day + timedelta(days=1), time(6))


def make_entry(email, full_name=None, role="primary", **fields) -> dict:
    return {"type": role, "email": email, "full_name": full_name, **fields}


def make_notice(landing_id, number, *entries, posted_day=DAY, **fields) -> dict:
    return {
        "landing_id": landing_id,
        "posted_day": posted_day,
        "ptype": "o",
        "fetched_at": morning_after(posted_day),
        "solicitation_number": number,
        "active": "Yes",
        "point_of_contact": list(entries),
        **fields,
    }


def make_raw_entry(email, full_name=None, role="primary", **fields) -> dict:
    return {"type": role, "email": email, "fullName": full_name, **fields}


def raw_notice(number, *entries, **fields) -> dict:
    return {
        "solicitationNumber": number,
        "active": "Yes",
        "pointOfContact": entries,
        **fields,
    }


def make_page(page_id, *raw_notices, posted_day=DAY, **fields) -> dict:
    return {
        "page_id": page_id,
        "posted_day": posted_day,
        "ptype": "o",
        "fetched_at": morning_after(posted_day),
        "http_status": 200,
        "body": json.dumps({"opportunitiesData": raw_notices}),
        **fields,
    }


def make_upload(upload_id, posted_day=DAY, **fields) -> dict:
    queued_at = morning_after(posted_day)
    return {
        "upload_id": upload_id,
        "posted_day": posted_day,
        "queued_at": queued_at,
        **fields,
    }


def make_description(object_id="58", without=()) -> dict:
    field_names = [name for name in MAPPED_JSON_NAMES if name not in without]
    fields = [{"id": str(100 + i), "name": name} for i, name in enumerate(field_names)]
    return {"object_id": object_id, "body": json.dumps({"fields": fields})}


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table and create any missing tables with defaults."""
    for table_name in TABLE_SCHEMAS:
        table_dir = Path(folder) / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            default_rows = (
                [make_description()] if table_name == "object_descriptions" else []
            )
            part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            pq.write_table(
                _to_arrow_table(table_name, tables.get(table_name, default_rows)),
                part_path,
            )
    return str(folder)


def write_page_files(folder: Path, pages: list[dict]) -> str:
    """Write each page as a JSON file, partitioned by `posted_day` and `ptype`."""
    for page in pages:
        partition_dir = (
            folder / f"posted_day={page['posted_day']}" / f"ptype={page['ptype']}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"page-{page['page_id']}.json").write_text(
            page["body"], encoding="utf-8"
        )
    return str(folder)
