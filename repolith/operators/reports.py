"""Aggregate reports, per-language rankings and top-k lists over repository tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolith.functions.derived import UNKNOWN_LANGUAGE, fork_ratio, star_tier
from repolith.functions.numeric import round_ratio

RATIO_SCALE = 1000


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, whatever their nulls."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def mean_rounded(col: str, places: int = 0) -> Column:
    """Aggregate: mean of the non-null integral values, rounded half away from zero."""
    return round_ratio(F.sum(F.col(col).cast("decimal(38,0)")), F.count(col), places)


def language_stats(silver: DataFrame) -> DataFrame:
    """Per filled language: count, mean stars (0 places), top stars, mean fork ratio (3 places).

    The fork-ratio mean is over the already rounded 3-place ratios, summed
    exactly in thousandths.
    """
    ratio_millis = F.round(F.col("fork_ratio") * RATIO_SCALE).cast("bigint")
    return (
        silver.groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("repo_count"),
            mean_rounded("stargazers_count").alias("avg_stars"),
            F.max("stargazers_count").alias("max_stars"),
            round_ratio(F.sum(ratio_millis), F.count(ratio_millis), 3, num_scale=3).alias("avg_fork_ratio"),
        )
        .orderBy(F.desc("repo_count"), F.asc("language"))
    )


def top_by_language(silver: DataFrame, n: int = 3) -> DataFrame:
    """Rows ranked at most ``n`` by stars within their language; ties share a rank.

    ``rank() <= n`` lets Spark insert a partial group limit before the shuffle,
    so a language holding most rows still ships only its top rows.
    """
    w = Window.partitionBy("language").orderBy(F.desc_nulls_last("stargazers_count"))
    return (
        silver.withColumn("rank_in_language", F.rank().over(w))
        .filter(F.col("rank_in_language") <= n)
        .select("language", "name", "stargazers_count", "rank_in_language")
        .orderBy("language", "rank_in_language", "name")
    )


def avg_age_by_language(silver: DataFrame) -> DataFrame:
    """Mean age in days per filled language, rounded; oldest first, NULL means last."""
    return (
        silver.groupBy("language")
        .agg(mean_rounded("repo_age_days").alias("avg_age_days"))
        .orderBy(F.desc_nulls_last("avg_age_days"), F.asc("language"))
    )


def language_breakdown(bronze: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest raw-language groups; NULL is its own group labelled 'Unknown'.

    A stored literal 'Unknown' stays a separate group, so two rows can read
    'Unknown'. Ties go to the smaller raw language, the NULL group last.
    """
    grouped = bronze.groupBy("language").agg(
        F.count(F.lit(1)).alias("repo_count"),
        mean_rounded("stargazers_count").alias("avg_stars"),
        F.max("stargazers_count").alias("top_stars"),
    )
    top = grouped.orderBy(F.desc("repo_count"), F.asc_nulls_last("language")).limit(k)
    return top.select(
        F.coalesce("language", F.lit(UNKNOWN_LANGUAGE)).alias("language"), "repo_count", "avg_stars", "top_stars")


def star_distribution(bronze: DataFrame) -> DataFrame:
    """Rows per star tier, largest first; empty tiers are absent."""
    return (
        bronze.groupBy(star_tier("stargazers_count").alias("star_tier"))
        .agg(F.count(F.lit(1)).alias("repo_count"))
        .orderBy(F.desc("repo_count"), F.asc("star_tier"))
    )


def top_k(df: DataFrame, by: str, k: int, columns: Sequence[str | Column], tie_break: str = "id") -> DataFrame:
    """The ``k`` rows with the greatest ``by`` (NULLs last, ties to the smaller key).

    Planned as TakeOrderedAndProject: each partition keeps its own top ``k``.
    """
    return df.orderBy(F.desc_nulls_last(by), F.asc(tie_break)).limit(k).select(*columns)


def most_forked(bronze: DataFrame, k: int = 10) -> DataFrame:
    return top_k(bronze, "forks_count", k, [
        "name", "language", "stargazers_count", "forks_count",
        fork_ratio("forks_count", "stargazers_count", 2).alias("fork_ratio")])


def recently_updated(bronze: DataFrame, k: int = 10) -> DataFrame:
    return top_k(bronze, "updated_at", k, ["name", "stargazers_count", "updated_at"])


def top_by_stars(bronze: DataFrame, k: int = 10, with_updated: bool = True) -> DataFrame:
    cols = ["name", "stargazers_count", "language"] + (["updated_at"] if with_updated else [])
    return top_k(bronze, "stargazers_count", k, cols)


def star_threshold_filter(bronze: DataFrame, min_stars_exclusive: int = 10_000) -> DataFrame:
    """Repositories with strictly more stars than the threshold (the search criterion)."""
    return bronze.filter(F.col("stargazers_count") > min_stars_exclusive)
