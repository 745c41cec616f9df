"""Conform tables with different schemas to the opportunity schema and union them."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedsync.operators.reshape import conform_schema, flatten_structs, union_by_name
from feedsync.schemas import ADDRESS_PARTS, OPPORTUNITY_FIELDS
from feedsync.sources.tables import read_table

log = logging.getLogger(__name__)

_TARGET_SCHEMA = StructType(
    [
        StructField("source_table", StringType()),
        StructField("source_id", LongType()),
        *[StructField(name, StringType()) for name in OPPORTUNITY_FIELDS],
    ]
)
_ADDRESS_RENAMES = {
    f"office_address.{part}": f"office_{part}" for part in ADDRESS_PARTS
}
_SOURCE_ID_COLUMNS = {
    "notices": "landing_id",
    "opportunity_uploads": "upload_id",
    "crm_opportunities": "record_id",
}


def conform_and_union(sources: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Conform and union sources given as ``{name: (df, id_col)}``, preserving rows and values.

    Logs the columns added as nulls and the columns dropped for each source.
    """
    conformed = []
    for name, (df, id_col) in sources.items():
        flat = flatten_structs(df).withColumnsRenamed(
            {**_ADDRESS_RENAMES, id_col: "source_id"}
        )
        flat = flat.withColumn("source_table", lit(name))
        added = [
            column for column in _TARGET_SCHEMA.names if column not in flat.columns
        ]
        dropped = [
            column for column in flat.columns if column not in _TARGET_SCHEMA.names
        ]
        log.info("%s: added %s; dropped %s", name, added, dropped)
        conformed.append(conform_schema(flat, _TARGET_SCHEMA))
    return union_by_name(conformed)


def conform_opportunity_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union notices, queued opportunities and CRM records under a common 27-column schema."""
    return conform_and_union(
        {
            name: (read_table(spark, data_dir, name), id_col)
            for name, id_col in _SOURCE_ID_COLUMNS.items()
        }
    )
