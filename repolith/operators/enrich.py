"""The silver repository table: bronze columns plus derived metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolith.functions.derived import fill_language, fork_ratio, repo_age_days, star_tier

SILVER_EXTRA = ("fork_ratio", "star_tier", "repo_age_days")


def silver_enrich(bronze: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Fill the language, add a 3-place fork ratio, the star tier and the age in days.

    Every input column is kept in place; the three metrics are appended.
    """
    return bronze.withColumns({
        "language": fill_language("language"),
        "fork_ratio": fork_ratio("forks_count", "stargazers_count", 3),
        "star_tier": star_tier("stargazers_count"),
        "repo_age_days": repo_age_days("created_at", as_of).cast("int"),
    })
