"""Approximate routing that searches fewer blocks but may miss pairs just above the minimum score.

Nearly every block contains a query's common, low-weight terms, so exact upper bounds rarely prune
one. Similar pairs get most of their score from rare, high-weight terms, which occur in few blocks.
Routing on those terms alone sends a query to just those blocks, each of which is searched exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from filmkin.operators.search import routing
from filmkin.sources.scratch import materialize


@dataclass(frozen=True)
class Probe:
    """Route each unit-length query by its top-weighted terms, covering `mass` of its squared norm.

    The selected terms cover at least `mass`. If all terms contributed proportionally, they would
    score their mass times the minimum score. A block is searched if they can reach `share` of that
    amount in it. Routes are never truncated, so a query whose top terms occur everywhere, as in a
    long series of near-duplicates, searches every block.
    """

    mass: float = 0.5
    share: float = 0.5

    def __post_init__(self):
        if not 0 < self.mass <= 1 or not 0 < self.share <= 1:
            raise ValueError(f"out of range: {self}")

    def certain_from(self, min_score: float) -> float:
        """Return the cosine above which no pair is missed, as low-weight terms can't score that much."""
        return max(min_score, sqrt(1 - self.mass) + self.share * min_score)

    def routes(
        self,
        queries: DataFrame,
        block_maxima: DataFrame,
        num_lanes: int,
        min_score: float,
    ) -> DataFrame:
        """Return `routing.routes` to the candidate blocks, all in turn 0 as they have no upper bounds."""
        candidate_routes = routing.routes(
            materialize(self._heavy_terms(queries)), block_maxima, num_lanes, min_score
        )
        loads = queries.groupBy("row_id").agg(F.sum(size("weights")).alias("load"))
        unbounded_routes = candidate_routes.selectExpr(
            "row_id", "block", "double('inf') AS bound", "0 AS turn"
        )
        return unbounded_routes.join(loads, "row_id")

    def _heavy_terms(self, chunks: DataFrame) -> DataFrame:
        """Keep the top-weighted terms, rescaled so that reaching `share` meets the minimum score."""
        weight_cutoff_sql = f"""aggregate(
            sort_array(weights, false),
            named_struct('mass', 0D, 'least', double('inf')),
            (h, w) -> if(
                h.mass < {self.mass} AND w > 0,
                named_struct('mass', h.mass + w * w, 'least', w),
                h))"""
        top_weights_sql = "filter(weights, w -> w >= heavy.least)"
        return chunks.withColumn("heavy", expr(weight_cutoff_sql)).selectExpr(
            "row_id",
            "filter(terms, (term, place) -> weights[place] >= heavy.least) AS terms",
            f"transform({top_weights_sql}, w -> w / heavy.mass / {self.share}D) AS weights",
        )
