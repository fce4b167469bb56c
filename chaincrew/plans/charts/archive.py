"""Jobs that process archived chart documents, including corrupt ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from chaincrew.functions.documents import parse_document, replace_bare_nan
from chaincrew.operators.dedupe import get_latest_per_key
from chaincrew.operators.ordered import OrderedGroups, lag_over_window
from chaincrew.operators.skew import join_summary
from chaincrew.sources import site
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import CHART_FILES
from chaincrew.sources.workspace import materialize, new_folder_path

DOCUMENT_KEY = ["chart", "season"]
VERSION_ORDER = ["written_at", "file_id"]


def read_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every archived scatter or bubble document into typed records.

    An empty or unreadable document yields one row at position 0 with the corresponding ``status``.
    """
    status = (
        when(col("records").isNull(), "unreadable")
        .when(size("records") == 0, "empty")
        .otherwise("ok")
    )
    return (
        _parse_documents(read_table(spark, data_dir, CHART_FILES))
        .withColumn("status", status)
        .select("file_id", *DOCUMENT_KEY, "status", posexplode_outer("records"))
        .select(
            "file_id",
            coalesce(col("pos") + 1, lit(0)).alias("position"),
            *DOCUMENT_KEY,
            "status",
            "col.*",
        )
    )


def current_chart_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the published directory from each chart's latest readable document, as strict JSON.

    ``n_skipped`` counts the newer files that could not be parsed.
    """
    files = read_table(spark, data_dir, CHART_FILES)
    n_records = array_size("records").cast("long").alias("n_records")
    versions = materialize(
        _parse_documents(files).select(*DOCUMENT_KEY, *VERSION_ORDER, n_records),
        "archive",
    )
    latest_readable = get_latest_per_key(
        versions.dropna(subset="n_records"), DOCUMENT_KEY, VERSION_ORDER
    )
    version_key = struct(*VERSION_ORDER)
    unreadable = versions.filter(col("n_records").isNull()).select(
        *DOCUMENT_KEY, version_key.alias("bad")
    )
    selected = (
        join_summary(unreadable, latest_readable, DOCUMENT_KEY)
        .filter(col("bad") > version_key)
        .unionByName(latest_readable, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY, "file_id", "written_at", "n_records")
        .agg(count("bad").alias("n_skipped"))
    )
    # Materialize the selection so Spark knows its size and can filter the bodies without a shuffle.
    current = materialize(selected, "newest").join(
        files.select("file_id", "body"), "file_id"
    )
    current = current.select(
        *selected.columns, replace_bare_nan(col("body")).alias("body")
    )
    site.publish_bodies(current, out_dir or new_folder_path(spark, "charts"))
    return current


def chart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the names added, dropped and moved between consecutive readable versions."""
    points = transform(
        F.filter("records", lambda record: record["name"].isNotNull()),
        lambda record: struct(record["name"].alias("name"), record["x"].alias("x")),
    )
    readable = materialize(
        _parse_documents(read_table(spark, data_dir, CHART_FILES)).select(
            *DOCUMENT_KEY, *VERSION_ORDER, points.alias("points")
        ),
        "archive",
    ).dropna(subset="points")
    version_pairs = (
        OrderedGroups.by_range(readable, DOCUMENT_KEY, VERSION_ORDER)
        .looking_back(
            1,
            previous_file_id=lag_over_window("file_id"),
            old_points=lag_over_window("points"),
        )
        .rows.dropna(subset="previous_file_id")
    )
    pair_key = ["file_id", *DOCUMENT_KEY, "previous_file_id"]
    is_old = col("pos") < col("n_old")
    changes_by_name = (
        version_pairs.withColumn("n_old", size("old_points"))
        .select(*pair_key, "n_old", posexplode_outer(concat("old_points", "points")))
        .groupBy(*pair_key, col("col.name").alias("name"))
        .agg(
            bool_or(is_old).alias("in_old"),
            bool_or(~is_old).alias("in_new"),
            F.abs(_first_x(~is_old) - _first_x(is_old)).alias("shift"),
        )
    )
    in_old = col("in_old")
    in_new = col("in_new")
    shift = col("shift")
    return changes_by_name.groupBy(*pair_key).agg(
        count_if(in_new & ~in_old).alias("n_added"),
        count_if(in_old & ~in_new).alias("n_dropped"),
        count_if(in_old & in_new).alias("n_kept"),
        F.max(shift).alias("max_shift"),
        F.min(when(shift.isNotNull(), struct(-shift, "name")))["name"].alias(
            "top_mover"
        ),
    )


def _parse_documents(files: DataFrame) -> DataFrame:
    """Parse each document's ``body`` into a ``records`` column.

    Parsing costs far more than a shuffle, so input with too few partitions is repartitioned first.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism, "file_id")
    return files.withColumn("records", parse_document(col("body")))


def _first_x(condition: Column) -> Column:
    """Return ``x`` from the first matching record, since a document may repeat a name."""
    return min_by("col.x", when(condition, col("pos")))
