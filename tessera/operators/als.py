"""Alternating least squares for explicit ratings, rank 5 by default.

Minimises ``sum (r - x_u . y_i)^2 + reg * (sum |x_u|^2 + sum |y_i|^2)`` over the
observed ratings.  Each half step solves one ridge regression per key:
``x_u = (sum_i y_i y_i^T + reg*I)^-1 sum_i r_ui y_i`` with ``reg`` added once,
not scaled by the key's rating count.

Plan per half step: join the ratings to the fixed side's factors, emit the
rank*(rank+1)/2 Gram products and rank right-hand-side products per rating, and
sum them in one ``groupBy(key)``.  Movies' sums combine map-side, so a movie on a
tenth of all ratings costs one partial row per task, not a tenth of the data
in one task.  Users have few ratings each, which seldom meet in one task before
they are dealt by user; so the ratings travel, not partial sums of nearly every one.
The per-key 5x5 solves run batched in a pandas UDF.

Every completed round is written as two Parquet tables under the run's work
folder.  Reading them back cuts the lineage, and a stopped run resumes from the
last complete round with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_prefix_hash
from tessera.functions.linalg import dot, ridge_solver, triangle_index


def hashed_vector(id_col: Column, rank: int, seed: int) -> Column:
    """Component f is h('<seed>:<id>:<f>') / 2^32, in [0, 1)."""
    return F.array(
        *[
            md5_prefix_hash(F.concat_ws(":", F.lit(str(seed)), id_col.cast("string"), F.lit(str(f))))
            / F.lit(2.0**32)
            for f in range(rank)
        ]
    )


def initial_factors(
    ids: DataFrame, id_col: str, rank: int = 5, seed: int = 31, init: str = "hash"
) -> DataFrame:
    """(id, factors) for every distinct id: hashed start, or all 0.5 with ``init='constant'``."""
    keys = ids.select(F.col(id_col).alias("id")).distinct()
    if init == "hash":
        vec = hashed_vector(F.col("id"), rank, seed)
    elif init == "constant":
        vec = F.array_repeat(F.lit(0.5), rank)
    else:
        raise ValueError(f"unknown init {init!r}")
    return keys.select("id", vec.alias("factors"))


def normal_equations(
    ratings: DataFrame, fixed: DataFrame, key: str, other: str, rank: int = 5, few: bool = False
) -> DataFrame:
    """(key, n, gram, rhs): Gram upper triangle by rows and right-hand side per key.

    With ``few``, no key has more ratings than fit into one task, and they are dealt there before they are summed.
    """
    joined = ratings.select(key, other, "rating").join(
        fixed.select(F.col("id").alias(other), F.col("factors").alias("y")), other
    )
    y = F.col("y")
    tri = triangle_index(rank)
    sums = [F.sum(y[i] * y[j]).alias(f"g{i}_{j}") for i, j in tri]
    sums += [F.sum(F.col("rating") * y[i]).alias(f"b{i}") for i in range(rank)]
    agg = (joined.repartition(key) if few else joined).groupBy(key).agg(F.count(F.lit(1)).alias("n"), *sums)
    return agg.select(
        key,
        "n",
        F.array(*[F.col(f"g{i}_{j}") for i, j in tri]).alias("gram"),
        F.array(*[F.col(f"b{i}") for i in range(rank)]).alias("rhs"),
    )


def half_step(
    ratings: DataFrame, fixed: DataFrame, key: str, other: str, rank: int = 5, reg: float = 1.0, few: bool = False
) -> DataFrame:
    """(id, factors): the ridge solution for every key that has ratings."""
    eq = normal_equations(ratings, fixed, key, other, rank, few)
    solve = ridge_solver(rank, reg)
    return eq.select(F.col(key).alias("id"), solve("gram", "rhs").alias("factors"))


def equal_component_step(
    ratings: DataFrame, fixed: DataFrame, key: str, other: str, rank: int = 5, reg: float = 1.0, few: bool = False
) -> DataFrame:
    """The half step when every fixed vector is b*(1,...,1): the answer is a*(1,...,1)
    with ``a = sum(r*b) / (rank * sum(b^2) + reg)``, two scalar sums per key.

    This is the exact solution from an all-equal start; a general solver drifts
    away from it because the Gram matrix is rank one plus ``reg*I``.
    """
    joined = ratings.select(key, other, "rating").join(
        fixed.select(F.col("id").alias(other), F.col("factors")[0].alias("b")), other
    )
    agg = (joined.repartition(key) if few else joined).groupBy(key).agg(
        F.sum(F.col("rating") * F.col("b")).alias("num"), F.sum(F.col("b") * F.col("b")).alias("bb")
    )
    a = F.col("num") / (F.lit(float(rank)) * F.col("bb") + F.lit(reg))
    return agg.select(F.col(key).alias("id"), F.array_repeat(a, rank).alias("factors"))


@dataclass
class ALSRun:
    """Factor tables of a finished run; each round is kept under ``work_dir``."""

    work_dir: str
    rounds: int
    user_factors: DataFrame  # id, factors
    item_factors: DataFrame  # id, factors

    def round_factors(self, spark: SparkSession, r: int) -> tuple[DataFrame, DataFrame]:
        return (
            spark.read.parquet(f"{self.work_dir}/round={r}/user"),
            spark.read.parquet(f"{self.work_dir}/round={r}/item"),
        )

    def factors(self) -> DataFrame:
        """side, id, factors for both sides."""
        return self.user_factors.select(F.lit("user").alias("side"), "id", "factors").unionByName(
            self.item_factors.select(F.lit("item").alias("side"), "id", "factors")
        )


def complete_rounds(spark: SparkSession, work_dir: str, rounds: int, users_from: int = 1) -> int:
    """The last round whose tables were written completely (0 if none); those of users are kept from ``users_from`` on."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(work_dir)
    fs = path.getFileSystem(conf)
    done = 0
    for r in range(1, rounds + 1):
        ok = all(
            fs.exists(jvm.org.apache.hadoop.fs.Path(f"{work_dir}/round={r}/{side}/_SUCCESS"))
            for side in (("user", "item") if r >= users_from else ("item",))
        )
        if not ok:
            break
        done = r
    return done


def als(
    current: DataFrame,
    work_dir: str,
    rank: int = 5,
    reg: float = 1.0,
    rounds: int = 10,
    init: str = "hash",
    seed: int = 31,
    user_col: str = "user_id",
    item_col: str = "movie_id",
    step=half_step,
) -> ALSRun:
    """Run (or resume) ``rounds`` rounds; each solves all users, then all items.

    ``step`` is the half-step solver: ``half_step`` in general, or
    ``equal_component_step`` for the all-equal constant start.
    """
    spark = current.sparkSession
    ratings = (
        current.select(user_col, item_col, F.col("rating").cast("double").alias("rating"))
        .repartition(user_col)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    done = complete_rounds(spark, work_dir, rounds)
    if done:
        items = spark.read.parquet(f"{work_dir}/round={done}/item")
    else:
        items = initial_factors(ratings, item_col, rank, seed, init)
    for r in range(done + 1, rounds + 1):
        users = step(ratings, items, user_col, item_col, rank, reg, few=True)
        users.write.mode("overwrite").parquet(f"{work_dir}/round={r}/user")
        users = spark.read.parquet(f"{work_dir}/round={r}/user")
        items = step(ratings, users, item_col, user_col, rank, reg)
        items.write.mode("overwrite").parquet(f"{work_dir}/round={r}/item")
        items = spark.read.parquet(f"{work_dir}/round={r}/item")
    ratings.unpersist()
    last = max(rounds, done)
    return ALSRun(
        work_dir,
        last,
        spark.read.parquet(f"{work_dir}/round={last}/user"),
        spark.read.parquet(f"{work_dir}/round={last}/item"),
    )


def predict(pairs: DataFrame, users: DataFrame, items: DataFrame, user_col="user_id", item_col="movie_id") -> DataFrame:
    """Adds user_factors, item_factors and prediction (their dot product, NULL if either is missing)."""
    u = users.select(F.col("id").alias(user_col), F.col("factors").alias("user_factors"))
    i = items.select(F.col("id").alias(item_col), F.col("factors").alias("item_factors"))
    joined = pairs.join(u, user_col, "left").join(i, item_col, "left")
    return joined.withColumn("prediction", dot(F.col("user_factors"), F.col("item_factors")))


def training_objective(current: DataFrame, users: DataFrame, items: DataFrame, reg: float) -> DataFrame:
    """One row: loss (squared error plus the regulariser) and rmse over the ratings."""
    err = predict(current.select("user_id", "movie_id", "rating"), users, items).select(
        (F.col("rating") - F.col("prediction")).alias("e")
    )
    fit = err.agg(F.sum(F.col("e") * F.col("e")).alias("sq"), F.count(F.lit(1)).alias("n"))

    def norm(df: DataFrame) -> Column:
        return df.select(F.sum(F.aggregate("factors", F.lit(0.0), lambda a, v: a + v * v))).scalar()

    return fit.select(
        (F.col("sq") + F.lit(reg) * (norm(users) + norm(items))).alias("loss"),
        F.sqrt(F.col("sq") / F.col("n")).alias("rmse"),
    )
