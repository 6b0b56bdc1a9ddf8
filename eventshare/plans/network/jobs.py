"""Jobs over the graph whose nodes are actors and whose edges are reported meetings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventshare.operators import graph
from eventshare.operators.page_rank import page_rank
from eventshare.settings import MEETING_CODES
from eventshare.sources.tables import read_feed


def actor_meeting_groups(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = MEETING_CODES
) -> DataFrame:
    """Find the connected components of actors linked directly or indirectly by meetings."""
    edges = graph.build_meeting_edges(read_feed(spark, data_dir), codes)
    return graph.find_connected_components(edges).withColumnRenamed("node", "actor")


def actor_meeting_influence(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Rank actors by their weighted PageRank in the graph of reported meetings."""
    edges = graph.build_meeting_edges(read_feed(spark, data_dir), codes)
    return page_rank(edges, damping, tolerance).withColumnRenamed("node", "actor")
