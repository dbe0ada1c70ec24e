"""Graph job that computes same-area links and zone PageRank from trip and zone files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.graph.patterns import same_area_links
from curbflow.graph.ranks import pagerank, top_ranked
from curbflow.graph.zone_graph import ZoneGraph
from curbflow.jobs.settings import JobSettings
from curbflow.operators.lineage import checkpoint
from curbflow.schemas import TRIP_TEXT_SCHEMA, ZONE_SCHEMA
from curbflow.sources.csv_files import read_trips_csv, read_zones_csv
from curbflow.sources.exports import export_name, find_available_run_time

GRAPH_FOLDER = "zone_graph"


def _preview(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(10, truncate=80)


def run(
    spark: SparkSession, settings: JobSettings, now: datetime | None = None
) -> DataFrame:
    """Build and preview the graph, write the results, and return the top five zones by PageRank.

    ``same_area_links`` and per-zone ``pagerank`` are written as Parquet to
    ``zone_graph_<run time>``. The trip files are fully scanned once, to count trips per link.
    """
    trips = read_trips_csv(spark, settings.trips_path)
    graph = ZoneGraph.of(trips, read_zones_csv(spark, settings.zones_path))
    run_time = find_available_run_time(spark, settings.output_path, [GRAPH_FOLDER], now)
    run_dir = f"{settings.output_path}/{export_name(GRAPH_FOLDER, run_time)}"

    print(f"Vertex schema: {ZONE_SCHEMA.simpleString()}")
    print(f"Edge schema: {TRIP_TEXT_SCHEMA.simpleString()}")
    _preview("Vertices", graph.vertices)
    _preview("Edges", graph.edges)
    _preview("Triplets", graph.triplets())

    links = checkpoint(graph.links()).rows
    same_area_df = same_area_links(graph.vertices, links)
    same_area_df.write.parquet(f"{run_dir}/same_area_links")
    written_df = spark.read.schema(same_area_df.schema).parquet(
        f"{run_dir}/same_area_links"
    )
    _preview("Same-area links", written_df.orderBy(F.desc("count"), "src_id", "dst_id"))

    ranks = pagerank(graph.vertices, links)
    ranks.write.parquet(f"{run_dir}/pagerank")
    print(f"Results written to {run_dir}")
    return top_ranked(spark.read.schema(ranks.schema).parquet(f"{run_dir}/pagerank"))
