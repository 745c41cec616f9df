"""Audience segmentation: k-means over each buyer's distribution of industry sectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_element_at,
)

from feedsync.functions.notices import lead_email, sector
from feedsync.operators.dedup import descending
from feedsync.plans.models.fitting import MAX_ITERATIONS, log_convergence
from feedsync.session import materialize, resolve_output_folder
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table

_SEED = 1


def build_sector_profiles(notices: DataFrame) -> DataFrame:
    """Return each lead's notice count, ``main_sector`` and ``by_sector`` map of notice counts."""
    counts = (
        notices.groupBy(lead_email().alias("lead_email"), sector().alias("sector"))
        .agg(count("*").alias("notices"))
        .dropna()
    )
    return counts.groupBy("lead_email").agg(
        F.sum("notices").alias("notice_count"),
        min_by("sector", struct(descending("notices"), "sector")).alias("main_sector"),
        map_from_entries(collect_list(struct("sector", "notices"))).alias("by_sector"),
    )


def assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add a zero-based ``segment`` to each profile. Identical profiles share a segment."""
    profiles = materialize(profiles)
    # Sector codes have two digits, so this collects at most 100 rows.
    sectors = profiles.select(explode(map_keys("by_sector"))).distinct().collect()
    if num_segments < 2 or not sectors:
        return profiles.withColumn("segment", lit(0))
    shares = [
        coalesce(try_element_at("by_sector", lit(code)), lit(0)) / col("notice_count")
        for (code,) in sorted(sectors)
    ]
    features = profiles.withColumn("features", array_to_vector(array(*shares)))
    model = KMeans(k=num_segments, seed=_SEED, tol=1e-3, maxIter=MAX_ITERATIONS).fit(
        features
    )
    log_convergence("the segments", model.summary.numIter)
    return (
        model.transform(features)
        .drop("features")
        .withColumnRenamed("prediction", "segment")
    )


def compute_segment_centroids(assignments: DataFrame) -> DataFrame:
    """Return each segment's size (``leads``) and centroid (``centre``) of mean sector shares."""
    sector_counts = assignments.select(
        "segment",
        "notice_count",
        posexplode("by_sector").alias("place", "sector", "notices"),
    )
    sector_totals = sector_counts.groupBy("segment", "sector").agg(
        F.sum(col("notices") / col("notice_count")).alias("share"),
        count_if(col("place") == 0).alias("leads"),
    )
    mean_share = struct("sector", col("share") / col("leads"))
    return (
        sector_totals.withColumn(
            "leads", F.sum("leads").over(Window.partitionBy("segment"))
        )
        .groupBy("segment", "leads")
        .agg(map_from_entries(sort_array(collect_list(mean_share))).alias("centre"))
    )


def segment_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 8
) -> DataFrame:
    """Cluster buyers by sector distribution and write the segment centroids."""
    assignments = assign_segments(
        build_sector_profiles(read_table(spark, data_dir, "notices")), segments
    )
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/segments"
    )
    table.write(compute_segment_centroids(assignments))
    return assignments.drop("by_sector")
