"""Jobs that recompute charts and publish them as JSON files.

Each job writes to ``out_dir`` and overwrites only the files for its own charts. ``out_dir``
defaults to a new directory in the shared workspace. If ``seasons`` is given, only those seasons
are read and published.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    when,
)

from chaincrew.arguments import lookup_choice
from chaincrew.concurrency import run_concurrently
from chaincrew.functions.documents import (
    bubble_record,
    parse_document,
    parse_record,
    serialize_record,
    scatter_record,
)
from chaincrew.functions.predicates import PLAY_TYPE_FLAGS
from chaincrew.operators.ordered import OrderedGroups
from chaincrew.plans.charts import catalog
from chaincrew.plans.charts.inputs import ChartInputs
from chaincrew.plans.charts.records import build_chart_records, union_records
from chaincrew.sources import site
from chaincrew.sources.workspace import materialize, new_folder_path


@dataclass(frozen=True)
class PublishResult:
    """The output of a single `publish` call."""

    site_dir: str
    seasons: Sequence[int]
    charts: Sequence[catalog.Chart]
    records: DataFrame

    def documents(self) -> DataFrame:
        """Read the current files as rows of season, chart and body."""
        return site.read_documents(self.records.sparkSession, *self._files())

    def lines(self) -> DataFrame:
        """Read the current files line by line using `site.read_lines`."""
        return site.read_lines(self.records.sparkSession, *self._files())

    def numbered(self) -> DataFrame:
        """Read the current files as typed records with season, chart and position."""
        return _add_record_positions(self.lines())

    def _files(self) -> tuple[str, Sequence[int], list[str]]:
        return self.site_dir, self.seasons, [chart.name for chart in self.charts]


def publish(
    inputs: ChartInputs, charts: Sequence[catalog.Chart], out_dir: str | None = None
) -> PublishResult:
    """Compute ``charts`` and write one file per chart for each season that has plays."""
    spark = inputs.plays.sparkSession
    site_dir = out_dir or new_folder_path(spark, "charts")

    def compute_records(group: Sequence[catalog.Chart]) -> DataFrame:
        return materialize(build_chart_records(inputs, group), "chart-records")

    def collect_seasons() -> list[int]:
        return sorted(
            row.season for row in inputs.plays.select("season").distinct().collect()
        )

    # Scatter, team bubble and passer charts need separate scans, which run concurrently.
    chart_groups = defaultdict(list)
    for chart in charts:
        chart_groups[type(chart), chart.shape].append(chart)
    if sum(shape == catalog.BUBBLE for _, shape in chart_groups) > 1:
        inputs = inputs.with_shared_looks()
    seasons, *record_dfs = run_concurrently(
        spark,
        collect_seasons,
        *(partial(compute_records, group) for group in chart_groups.values()),
    )
    records = union_records(record_dfs)
    chart_names = [chart.name for chart in charts]
    site.publish_records(_with_json(records, charts), seasons, chart_names, site_dir)
    return PublishResult(site_dir, seasons, charts, records)


def read_published(
    spark: SparkSession, site_dir: str, season: int, chart: str
) -> DataFrame:
    """Read a published chart as typed records with their ``position``, without recomputing it.

    Files are read line by line, except documents restored from the archive, which keep their
    original formatting and are read as whole files.
    """
    lookup_choice("chart", chart, catalog.PUBLISHED_CHARTS)
    document = spark.read.text(site.chart_path(site_dir, season, chart), wholetext=True)
    lines = site.read_lines(spark, site_dir, [season], [chart])
    if lines.filter(col("record").isNull() & ~col("value").isin("[", "]")).isEmpty():
        return _add_record_positions(lines).drop("season", "chart")
    records = document.select(posexplode(parse_document(col("value"))))
    return records.select((col("pos") + 1).alias("position"), "col.*")


def refresh_all_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    charts: Iterable[str] = tuple(catalog.PUBLISHED_CHARTS),
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Republish the given charts and seasons (all by default) and return a manifest of the files.

    The manifest is built by reading the files back, so it reflects what the site serves.
    """
    inputs = ChartInputs.from_folder(spark, data_dir, seasons)
    published = publish(inputs, catalog.get_charts_by_name(charts), out_dir)
    shapes = {shape: lit(shape) for shape in _get_shapes(published.charts)}
    record_order = when(col("record").isNotNull(), col("place"))
    return (
        published.lines()
        .withColumn("point", parse_record(col("record")))
        .groupBy(
            "season", "chart", _value_for_shape(published.charts, shapes).alias("shape")
        )
        .agg(
            count("record").alias("n_records"),
            min_by("point.name", record_order).alias("first_name"),
            max_by("point.name", record_order).alias("last_name"),
            *(avg(f"point.{axis}").alias(f"mean_{axis}") for axis in "xyr"),
        )
    )


def refresh_chart_on_request(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chart: str = "epa",
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Republish one chart by name and return the documents just written, one per season."""
    inputs = ChartInputs.from_folder(spark, data_dir, seasons)
    documents = publish(
        inputs, catalog.get_charts_by_name([chart]), out_dir
    ).documents()
    return documents.withColumn("records", parse_document(col("body"))).select(
        "season",
        "chart",
        size("records").cast("long").alias("n_records"),
        col("records.name").alias("names"),
        "body",
    )


def chart_epa(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Publish the home page chart: each team's offensive vs. defensive EPA per play."""
    return _publish_and_get_records(spark, data_dir, out_dir, seasons, [catalog.epa()])


def chart_succ(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Publish each team's offensive success rate vs. success rate allowed."""
    return _publish_and_get_records(
        spark, data_dir, out_dir, seasons, [catalog.success()]
    )


def chart_play_type(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: str | None = None,
    play_type: str | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Publish EPA vs. success rate on dropbacks and on rushes, for offense and defense."""
    charts = catalog.get_charts_for_sides(
        _resolve_choices("play type", play_type, PLAY_TYPE_FLAGS), side
    )
    return _publish_and_get_records(spark, data_dir, out_dir, seasons, charts)


def chart_dropback_rush(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: str | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Publish EPA per dropback vs. EPA per rush, for offense and defense."""
    charts = catalog.get_charts_for_sides(["dropback_rush"], side)
    return _publish_and_get_records(spark, data_dir, out_dir, seasons, charts)


def chart_succ_epa(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: str | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Publish EPA vs. success rate on all scrimmage plays, for offense and defense."""
    charts = catalog.get_charts_for_sides(["succ_epa"], side)
    return _publish_and_get_records(spark, data_dir, out_dir, seasons, charts)


def chart_downs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: str | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Publish EPA vs. success rate on early and on late downs, for offense and defense."""
    charts = catalog.get_charts_for_sides(catalog.DOWN_GROUPS.values(), side)
    return _publish_and_get_records(spark, data_dir, out_dir, seasons, charts)


def chart_short_yardage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: str | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Publish EPA per short-yardage play vs. the conversion rate of those series."""
    charts = catalog.get_charts_for_sides(["short"], side)
    return _publish_and_get_records(spark, data_dir, out_dir, seasons, charts)


def chart_play_design(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: str | None = None,
    tag: str | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Publish the bubble charts of screens, trick plays, motion, no-huddle and run-pass options."""
    charts = catalog.get_charts_for_sides(
        _resolve_choices("tag", tag, catalog.DESIGN_TAGS), side
    )
    return _publish_and_get_records(spark, data_dir, out_dir, seasons, charts)


def chart_qb_play_action(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    more_dropbacks_than: int = catalog.QUALIFYING_DROPBACKS,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Publish the quarterback chart of play-action EPA, success rate and volume, best first."""
    charts = [catalog.PasserChart(more_dropbacks_than)]
    return _publish_and_get_records(spark, data_dir, out_dir, seasons, charts).drop(
        "chart"
    )


def _publish_and_get_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    seasons: Sequence[int] | None,
    charts: Sequence[catalog.Chart],
) -> DataFrame:
    return publish(
        ChartInputs.from_folder(spark, data_dir, seasons), charts, out_dir
    ).records


def _add_record_positions(lines: DataFrame) -> DataFrame:
    points = lines.filter(col("record").isNotNull()).select(
        "season", "chart", "place", parse_record(col("record")).alias("point")
    )
    ranked = (
        OrderedGroups.by_range(points, ["season", "chart"], ["place"])
        .ranked("position")
        .rows
    )
    return ranked.select("season", "chart", col("position").cast("int"), "point.*")


def _resolve_choices(
    arg_name: str, name: str | None, choices: dict[str, str]
) -> list[str]:
    if name is None:
        return list(choices)
    lookup_choice(arg_name, name, choices)
    return [name]


def _with_json(records: DataFrame, charts: Sequence[catalog.Chart]) -> DataFrame:
    """Add a JSON ``record`` column. Passers are labelled by name and teams by abbreviation."""
    label = coalesce("name", "team") if "name" in records.columns else col("team")
    builders = {catalog.SCATTER: scatter_record, catalog.BUBBLE: bubble_record}
    json_by_shape = {
        shape: serialize_record(builders[shape]("label"))
        for shape in _get_shapes(charts)
    }
    return records.withColumn("label", label).withColumn(
        "record", _value_for_shape(charts, json_by_shape)
    )


def _get_shapes(charts: Sequence[catalog.Chart]) -> list[str]:
    return sorted({chart.shape for chart in charts})


def _value_for_shape(
    charts: Sequence[catalog.Chart], values_by_shape: dict[str, Column]
) -> Column:
    """Return an expression that selects each row's value based on the shape of its ``chart``."""
    return coalesce(
        *(
            when(col("chart").isin([c.name for c in charts if c.shape == shape]), value)
            for shape, value in values_by_shape.items()
        )
    )
