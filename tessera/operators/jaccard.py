"""Jaccard k-medoids over token sets.

Distance between token sets A and B is ``1 - |A and B| / |A or B|``; two empty
sets are 0 apart.  The k medoids are always a bounded list (k token sets), so
every post is compared with them inside one projection: the medoid sets travel
as literals, ``array_intersect`` gives each overlap, and ``array_min`` over
``(distance, cluster)`` structs picks the nearest, lowest cluster first on ties.
Posts are never shuffled or joined to do this.

The medoid sweep tries one swap per seed cluster, in ascending order.  All
candidates are known up front, so each post's distances to the k seeds and the
k candidates are computed once and persisted; every trial swap is then a
single sum of per-post minima over that table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_trailing_ws, token_set

Medoids = list[tuple[int, int, list[str]]]  # (cluster, tweet_id, tokens)


def token_sets(tweets: DataFrame) -> DataFrame:
    """tweet_id, tokens (distinct, binary order), n_tokens."""
    staged = tweets.select("tweet_id", "text", strip_trailing_ws(F.col("text")).alias("_stripped"))
    return staged.select(
        "tweet_id", token_set(F.col("text"), F.col("_stripped")).alias("tokens")
    ).withColumn("n_tokens", F.size("tokens").cast("int"))


def jaccard_distance(a: Column, b: Column) -> Column:
    """Distance of two distinct-token arrays; 0 for two empty sets."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - inter
    return F.when(union == 0, F.lit(0.0)).otherwise(1.0 - inter / union)


def _literal_set(tokens: list[str]) -> Column:
    if not tokens:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(t) for t in tokens])


def seed_medoids(sets: DataFrame, k: int = 25) -> DataFrame:
    """The k lowest tweet ids with their token sets; cluster i is the i-th lowest."""
    top = sets.orderBy("tweet_id").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("tweet_id")).cast("int").alias("cluster"),
        "tweet_id",
        "tokens",
    )


def resolve_seed_ids(sets: DataFrame, seeds: DataFrame) -> DataFrame:
    """Look up a seed list (cluster, tweet_id) in the corpus: cluster, tweet_id, tokens.

    The seed list is k rows, so it is broadcast; an id missing from the corpus
    raises instead of becoming an empty medoid.
    """
    found = sets.join(F.broadcast(seeds.select("cluster", "tweet_id")), "tweet_id")
    missing = seeds.join(sets.select("tweet_id"), "tweet_id", "left_anti").select(
        F.count(F.lit(1))
    ).scalar()
    check = F.when(missing > 0, F.raise_error(F.lit("a seed id is not in the corpus")).cast("boolean"))
    return found.select("cluster", "tweet_id", "tokens").where(F.coalesce(check, F.lit(True)))


def collect_medoids(medoids: DataFrame, k: int) -> Medoids:
    rows = sorted((int(r.cluster), int(r.tweet_id), list(r.tokens)) for r in medoids.collect())
    if len(rows) < k:
        raise ValueError(f"k={k} seeds requested but only {len(rows)} posts exist")
    return rows


def medoid_distances(sets: DataFrame, medoids: Medoids) -> DataFrame:
    """One row per (post, medoid): tweet_id, cluster, distance."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("cluster"), jaccard_distance(F.col("tokens"), _literal_set(t)).alias("distance"))
            for c, _, t in medoids
        ]
    )
    return sets.select("tweet_id", F.inline(pairs))


def distance_array(sets: DataFrame, medoids: Medoids, name: str) -> DataFrame:
    """Adds ``name``: the array of distances to the medoids, in the given order."""
    return sets.withColumn(
        name, F.array(*[jaccard_distance(F.col("tokens"), _literal_set(t)) for _, _, t in medoids])
    )


def nearest_from_array(dist: Column, clusters: list[int]) -> Column:
    """struct(d, c): the smallest distance in ``dist`` and its cluster, lowest cluster on ties."""
    return F.array_min(
        F.array(*[F.struct(dist[i].alias("d"), F.lit(c).alias("c")) for i, c in enumerate(clusters)])
    )


def assign(sets: DataFrame, medoids: Medoids, keep: tuple[str, ...] = ()) -> DataFrame:
    """tweet_id, cluster, distance (plus ``keep`` columns): each post's nearest medoid."""
    clusters = [c for c, _, _ in medoids]
    with_d = distance_array(sets, medoids, "_d")
    best = nearest_from_array(F.col("_d"), clusters)
    return with_d.select(
        "tweet_id",
        best["c"].cast("int").alias("cluster"),
        best["d"].alias("distance"),
        *keep,
    )


def objective(assigned: DataFrame) -> DataFrame:
    """posts, cost (sum of distances) and sse (sum of squared distances)."""
    return assigned.agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)).alias("sse"),
    )


@dataclass
class SweepResult:
    """Outcome of the medoid sweep; the assignment stays a lazy DataFrame."""

    seeds: Medoids
    medoids: Medoids
    seed_cost: float
    cost: float
    best_cost: float
    swaps_kept: int
    table: DataFrame = field(repr=False)  # tweet_id, distances to seeds (_ds) and candidates (_dc)
    use_candidate: list[bool] = field(default_factory=list)
    trial_costs: list[float] = field(default_factory=list)

    def assignment(self) -> DataFrame:
        clusters = [c for c, _, _ in self.seeds]
        chosen = F.array(
            *[
                (F.col("_dc") if use else F.col("_ds"))[i]
                for i, use in enumerate(self.use_candidate)
            ]
        )
        best = nearest_from_array(chosen, clusters)
        return self.table.select(
            "tweet_id", best["c"].cast("int").alias("cluster"), best["d"].alias("distance")
        )


def _config_costs(
    table: DataFrame, base_use: list[bool], block: list[int], configs: list[list[bool]]
) -> list[float]:
    """Total cost of several medoid configurations, all in one aggregate over the table.

    The configurations agree with ``base_use`` outside ``block``, so each row's
    minimum over those clusters is computed once and combined with ``least`` over
    the few block positions; the expressions stay small enough to be compiled.
    """

    def pick(i: int, use_candidate: bool) -> Column:
        return (F.col("_dc") if use_candidate else F.col("_ds"))[i]

    others = [i for i in range(len(base_use)) if i not in block]
    rest = (
        F.array_min(F.array(*[pick(i, base_use[i]) for i in others]))
        if others
        else F.lit(None).cast("double")
    )
    with_rest = table.select(rest.alias("_rest"), "_ds", "_dc")
    sums = [
        F.coalesce(F.sum(F.least(F.col("_rest"), *[pick(i, cfg[i]) for i in block])), F.lit(0.0)).alias(f"c{j}")
        if block
        else F.coalesce(F.sum("_rest"), F.lit(0.0)).alias(f"c{j}")
        for j, cfg in enumerate(configs)
    ]
    row = with_rest.agg(*sums).first()
    return [float(row[j]) for j in range(len(configs))]


def sweep(
    sets: DataFrame,
    seeds: Medoids,
    candidates: dict[int, tuple[int, list[str]]],
    accept: str = "improving",
    rel_tol: float = 1e-9,
    lookahead: int = 4,
) -> SweepResult:
    """One ascending pass over the clusters that have a candidate.

    ``candidates`` maps cluster -> (tweet_id, tokens) for the clusters that were
    non-empty under the seed assignment.  With ``accept='improving'`` a swap is
    kept only when the cost falls by more than ``rel_tol * max(1, cost)``; with
    ``accept='always'`` every swap is kept.

    The decisions are sequential, but one aggregate evaluates the next
    ``lookahead`` trial swaps under every combination of the outcomes before them
    (2^lookahead - 1 cost sums), so the sweep needs one pass per ``lookahead``
    swaps instead of one per swap, with exactly the same decisions.
    """
    cand_list: Medoids = [
        (c, *(candidates.get(c) or (tid, toks))) for c, tid, toks in seeds
    ]
    table = distance_array(distance_array(sets.select("tweet_id", "tokens"), seeds, "_ds"), cand_list, "_dc")
    table = table.select("tweet_id", "_ds", "_dc").persist(StorageLevel.MEMORY_AND_DISK)
    steps = [i for i, (c, _, _) in enumerate(seeds) if c in candidates]
    use = [False] * len(seeds)
    seed_cost = None
    cost = best = 0.0
    kept = 0
    trials: list[float] = []
    pos = 0
    while pos < len(steps) or seed_cost is None:
        block = steps[pos : pos + lookahead]
        # configs[(outcomes of earlier steps in the block)] -> trial config of the next step
        keys: list[tuple[bool, ...]] = []
        configs: list[list[bool]] = []
        for depth, step in enumerate(block):
            for bits in range(2**depth):
                outcome = tuple(bool(bits >> j & 1) for j in range(depth))
                trial = list(use)
                for j, taken in enumerate(outcome):
                    trial[block[j]] = taken
                trial[step] = True
                keys.append(outcome)
                configs.append(trial)
        extra = [list(use)] if seed_cost is None else []
        values = _config_costs(table, use, block, extra + configs)
        if seed_cost is None:
            seed_cost = values[0]
            cost = best = seed_cost
            values = values[1:]
        lookup = dict(zip([(len(k), k) for k in keys], values))
        outcome: tuple[bool, ...] = ()
        for depth, step in enumerate(block):
            trial_cost = lookup[(depth, outcome)]
            trials.append(trial_cost)
            taken = accept == "always" or trial_cost < cost - rel_tol * max(1.0, cost)
            if taken:
                use[step] = True
                cost = trial_cost
                kept += 1
            best = min(best, trial_cost)
            outcome = outcome + (taken,)
        pos += lookahead
    medoids = [cand_list[i] if u else seeds[i] for i, u in enumerate(use)]
    return SweepResult(seeds, medoids, seed_cost, cost, best, kept, table, use, trials)
