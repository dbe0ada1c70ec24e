"""Candidate pair generation for hash buckets, without enumerating all pairs in each bucket.

Only connectivity matters, so members that are already connected need no comparison. Each item is
first compared with its hub, the most central item it shares a bucket with. This resolves a cluster
of near-duplicates of any size with one comparison per item. Only members left outside their
bucket's main component are then compared with the rest, so no link between components is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.components import connected_components
from curbflow.operators.lineage import Checkpoint, checkpoint
from curbflow.operators.skew import join_lookup

_LARGE_BUCKET_THRESHOLD = 256
_CHAINS_PER_BUCKET = 32
_NEIGHBOURS = 2


@dataclass(frozen=True)
class SharedBuckets:
    """The ``(bucket, id)`` rows of buckets with more than one member.

    An item's ``centrality`` is the total size of its buckets.
    """

    members: Checkpoint

    @classmethod
    def of(cls, members: DataFrame) -> "SharedBuckets":
        """Build from ``(bucket, id)`` rows, dropping singleton buckets."""
        sizes = checkpoint(members.groupBy("bucket").count().filter(F.col("count") > 1))
        shared = join_lookup(
            members, sizes.rows, ["bucket"], ["id"], "inner", sizes.byte_count
        )
        centrality = F.sum("count").over(Window.partitionBy("id"))
        return cls(
            checkpoint(shared.select("bucket", "id", centrality.alias("centrality")))
        )

    def _by_bucket(self, members: DataFrame, summary: DataFrame) -> DataFrame:
        return join_lookup(
            members, summary, ["bucket"], ["id"], "inner", self.members.byte_count
        )

    def hubs(self) -> Checkpoint:
        """Return one row per ``id`` with its ``hub``. An item can be its own hub."""
        bucket_hubs = self.members.rows.groupBy("bucket").agg(
            F.max(F.struct("centrality", "id")).alias("leader")
        )
        hub_candidates = self._by_bucket(self.members.rows, bucket_hubs)
        return checkpoint(
            hub_candidates.groupBy("id").agg(F.max("leader")["id"].alias("hub"))
        )

    def neighbours(self) -> DataFrame:
        """Pair each ``id`` in large buckets with up to two ``other`` members of similar centrality.

        A hub can have high centrality because it partly overlaps several clusters, yet match none.
        Also comparing neighbours connects those clusters without an all-pairs comparison.
        """
        salt = F.pmod(F.xxhash64("bucket", "id"), _CHAINS_PER_BUCKET)
        chain_window = Window.partitionBy("bucket", salt).orderBy("centrality", "id")
        sample_window = Window.partitionBy("id").orderBy(F.xxhash64("id", "other"))
        return (
            self.members.rows.filter(F.col("centrality") > _LARGE_BUCKET_THRESHOLD)
            .select("id", F.lag("id").over(chain_window).alias("other"))
            .dropna()
            .distinct()
            .withColumn("draw", F.row_number().over(sample_window))
            .filter(F.col("draw") <= _NEIGHBOURS)
            .drop("draw")
        )

    def _unsettled(self, components: Checkpoint) -> Checkpoint:
        """Return the members of buckets that span more than one of the current components.

        Members with the same ``label`` are known to be connected. ``anchor`` is the bucket's
        majority label, falling back to that of its most central member. ``size`` is the bucket size.
        """
        labelled = self.members.rows.join(components.sized(), "id", "left").select(
            "bucket", "id", "centrality", F.coalesce("component", "id").alias("label")
        )
        has_majority = 2 * F.max("count") > F.sum("count")
        anchor = F.when(has_majority, F.max_by("label", "count")).otherwise(
            F.max_by("label", "leader")
        )
        unresolved_buckets = (
            labelled.groupBy("bucket", "label")
            .agg(
                F.count("*").alias("count"),
                F.max(F.struct("centrality", "id")).alias("leader"),
            )
            .groupBy("bucket")
            .agg(
                anchor.alias("anchor"),
                F.sum("count").alias("size"),
                (F.count("*") > 1).alias("divided"),
            )
            .filter("divided")
            .drop("divided")
        )
        return checkpoint(
            self._by_bucket(labelled.drop("centrality"), unresolved_buckets)
        )

    def groups(
        self, hub_links: DataFrame, find_links: Callable[[Checkpoint], DataFrame]
    ) -> Checkpoint:
        """Compute connected components, starting from the verified ``(id, other)`` links to hubs.

        ``find_links`` receives the members of buckets that still span multiple components. It must
        return links that connect each member whose ``label`` differs from the ``anchor`` to its
        matches.
        """
        components = connected_components(hub_links)
        unresolved = self._unsettled(components)
        if (
            unresolved.row_count
            and (new_links := checkpoint(find_links(unresolved))).row_count
        ):
            return connected_components(new_links.rows.union(components.rows))
        return components
