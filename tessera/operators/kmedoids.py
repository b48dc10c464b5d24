"""Jaccard k-medoids with one sweep of medoid swaps.

1. Assign every post to its nearest seed medoid.
2. From that seed membership propose one candidate per non-empty cluster: the
   later post of the cluster's closest pair (``rule='closest_pair'``), or the
   second-lowest post id (``rule='second_member'``).
3. Sweep the clusters in ascending order: swap the candidate in, reassign all
   posts, and keep the swap if the cost fell (``accept='improving'``) or always
   (``accept='always'``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import jaccard as jc
from tessera.operators import simjoin as sj


def propose(members: DataFrame, rule: str) -> dict[int, int]:
    """cluster -> candidate post id, from the seed membership."""
    if rule == "closest_pair":
        return {c: b for c, b, _, _ in sj.closest_pairs(members)}
    if rule == "second_member":
        return dict(sj.second_members(members))
    raise ValueError(f"unknown candidate rule {rule!r}")


def kmedoids(
    sets: DataFrame, seeds: jc.Medoids, rule: str = "closest_pair", accept: str = "improving"
) -> jc.SweepResult:
    """Run the seed assignment, candidate proposal and sweep over ``sets`` (tweet_id, tokens)."""
    members = jc.assign(sets, seeds, keep=("tokens",)).persist(StorageLevel.MEMORY_AND_DISK)
    picks = propose(members, rule)
    members.unpersist()
    tokens = {
        r.tweet_id: list(r.tokens)
        for r in sets.where(F.col("tweet_id").isin(list(picks.values()))).collect()
    }
    candidates = {c: (tid, tokens[tid]) for c, tid in picks.items()}
    return jc.sweep(sets, seeds, candidates, accept=accept)
