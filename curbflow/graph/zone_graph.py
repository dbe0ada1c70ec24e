"""Directed multigraph of zones and trips.

Algorithms never iterate over individual trips. They take ``links``: edges reduced to one weighted
row per zone pair in a single pass with map-side aggregation. This removes skew from high-volume
zones, so downstream cost depends only on the size of the zone lookup table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.operators.lineage import Checkpoint, broadcast_if_small, checkpoint
from curbflow.operators.skew import join_lookup
from curbflow.schemas import ZONE_ATTRIBUTES, ZONE_KEY


def build_vertices(zones: DataFrame) -> DataFrame:
    """Build one vertex per zone, using ``LocationID`` as ``id``."""
    return zones.select(F.col(ZONE_KEY).alias("id"), *ZONE_ATTRIBUTES)


def build_edges(trips: DataFrame, *attributes: Column | str) -> DataFrame:
    """Build one directed edge per trip, keeping duplicates, self-loops and unknown endpoints."""
    endpoints = (
        F.col("pickup_location").alias("src"),
        F.col("dropoff_location").alias("dst"),
    )
    return trips.select(*endpoints, *attributes)


@dataclass(frozen=True)
class ZoneGraph:
    """A graph with unique vertex ids. Edge ``src`` and ``dst`` may reference missing vertices."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def of(
        cls, trips: DataFrame, zones: DataFrame, *edge_attributes: Column | str
    ) -> "ZoneGraph":
        """Build a graph from trips and zones, including ``edge_attributes`` on the edges."""
        return cls(build_vertices(zones), build_edges(trips, *edge_attributes))

    def triplets(self) -> DataFrame:
        """Return ``(src)-[edge]->(dst)`` as three structs for each edge between known zones."""
        vertex_structs = self.vertices.select("id", F.struct("*"))
        df = self.edges.select("src", "dst", F.struct("*")).toDF(
            "src_id", "dst_id", "edge"
        )
        for side in ("src", "dst"):
            df = join_lookup(
                df, vertex_structs.toDF(f"{side}_id", side), [f"{side}_id"], ["edge"]
            )
        return df.select("src", "edge", "dst")

    def flat_triplets(self) -> DataFrame:
        """Flatten the triplet structs into top-level columns, such as ``src_Borough``."""
        triplets = self.triplets()
        return triplets.selectExpr(
            *(
                f"{struct_col.name}.{field} AS {struct_col.name}_{field}"
                for struct_col in triplets.schema
                for field in struct_col.dataType.names
            )
        )

    def links(self, *group_cols: str, **measures: Column) -> DataFrame:
        """Aggregate the ``trips`` count and any ``measures`` per directed pair of known zones."""
        vertex_ids = broadcast_if_small(self.vertices.select("id"))
        agg_exprs = (measure.alias(name) for name, measure in measures.items())
        return (
            self.edges.groupBy(*group_cols, "src", "dst")
            .agg(F.count("*").alias("trips"), *agg_exprs)
            .join(vertex_ids.toDF("dst"), "dst")
            .join(vertex_ids.toDF("src"), "src")
        )


def with_outgoing_trips(links: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``outgoing``, the total number of trips from each link's source."""
    return links.withColumn(
        "outgoing", F.sum("trips").over(Window.partitionBy(*group_cols, "src"))
    )


def symmetrise_links(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit each link in both directions, dropping self-loops."""
    stack_sql = "stack(2, src, dst, dst, src) AS (src, dst)"
    return links.filter("src != dst").selectExpr(stack_sql, *extra_cols)


@dataclass(frozen=True)
class VertexNumbers:
    """An order-preserving integer encoding of vertex ids, for cheaper join keys."""

    table: Checkpoint

    @classmethod
    def of(cls, vertices: DataFrame) -> "VertexNumbers":
        """Number the vertices. Checkpointing keeps the numbers stable if an executor is lost."""
        sorted_ids = vertices.select("id").orderBy("id")
        return cls(
            checkpoint(sorted_ids.withColumn("number", F.monotonically_increasing_id()))
        )

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Encode the vertex ids in ``columns`` as integers."""
        return self._swap(df, columns, "id", "number")

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the integers in ``columns`` back to vertex ids."""
        return self._swap(df, columns, "number", "id")

    def _swap(
        self, df: DataFrame, columns: tuple[str, ...], from_col: str, to_col: str
    ) -> DataFrame:
        mapping = self.table.sized().select(from_col, to_col)
        column_order = df.columns
        for name in columns:
            joined = df.join(mapping.toDF(name, "_new"), name)
            df = joined.selectExpr(
                *(f"_new AS {c}" if c == name else c for c in column_order)
            )
        return df


def assign_group_ids(
    vertices: DataFrame, labels: DataFrame, output_col: str
) -> DataFrame:
    """Return each vertex with its group id (the minimum member id) and group size.

    ``labels`` has the columns ``id`` and ``label``, where each label is a labelled vertex's id.
    Unlabelled vertices form singleton groups.
    """
    members = vertices.join(labels, "id", "left").selectExpr(
        "id", "coalesce(label, id) AS label"
    )
    groups = members.groupBy("label").agg(
        F.min("id").alias(output_col), F.count("*").alias(f"{output_col}_size")
    )
    return members.join(groups, "label").drop("label")
