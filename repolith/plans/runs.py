"""Jobs about single nightly runs: undo one, replay all, and follow their effect on the gold tables.

The feed is validated once and stored; every job then works on typed rows. A
repository's records are reduced to one per run, or to one before and one
after a run, before anything is compared.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolith.functions.derived import fill_language, fork_ratio
from repolith.functions.numeric import round_ratio
from repolith.model import REPO_COLUMNS, REPO_MODEL
from repolith.operators import enrich, incremental, merge, quality, reports
from repolith.operators import validate as v
from repolith.plans.feed import FEED_BOOKMARK, FEED_KEY, feed, validated_feed
from repolith.plans.ingest import RepoStore
from repolith.plans.reports import snapshot
from repolith.session import as_of_column, new_run_dir
from repolith.sources.versioned import VersionedTable

#: What decides whether a repository's gold statistics change.
_GOLD_INPUTS = ("language", "name", "stargazers_count", "forks_count")


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _typed_feed(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Every landed row, copies included, with typed columns and ``valid``; the text of valid records is left out."""
    validated = validated_feed(feed(spark, data_dir))
    valid = v.is_valid()
    rows = validated.select(
        FEED_KEY, "run_id", "page", "pos", "fetched_at", *REPO_COLUMNS, valid.alias("valid"), v.ERRORS,
        v.reject_id(REPO_MODEL).alias("reject_id"), F.when(~valid, F.col("record")).alias("record"))
    return _stored(rows, f"{run_dir}/typed_feed")


def _rewritten_by(typed: DataFrame, stored: DataFrame, run_id: int) -> DataFrame:
    """Repositories whose present row comes from the run: id, that row (``now``) and the one without the run (``before``).

    ``before`` is NULL for a repository that only this run brought.
    """
    row = F.struct(FEED_KEY, "run_id", *REPO_COLUMNS)
    winners = typed.where("valid").groupBy("id").agg(
        F.max(row).alias("now"), F.max(F.when(F.col("run_id") != run_id, row)).alias("other"))
    old = stored.select("id", F.struct(*REPO_COLUMNS).alias("old"))
    other = F.when(F.col("other").isNotNull(), F.struct(*(F.col(f"other.{c}").alias(c) for c in REPO_COLUMNS)))
    return winners.where(F.col("now.run_id") == run_id).join(old, "id", "left").select(
        "id", "now", F.coalesce(other, "old").alias("before"))


def _merged(typed: DataFrame, stored: DataFrame) -> DataFrame:
    winners = merge.last_write_wins(typed.where("valid"), "id", order=(FEED_KEY,), columns=REPO_COLUMNS[1:])
    return merge.keyed_upsert(stored, winners, "id")


def run_undo(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """What undoing a nightly run does to each repository it wrote last; the restored table becomes a new version.

    Without a ``run_id`` the run with the most rejected records is undone, the
    latest among equals. Repositories that only this run brought are removed;
    the others get back their last record from another run, else their stored row.
    """
    run_dir = new_run_dir(spark, "run_undo")
    typed, stored = _typed_feed(spark, data_dir, run_dir), snapshot(spark, data_dir)
    if run_id is None:
        flags = typed.select("run_id", FEED_KEY, "valid").distinct()
        worst = flags.groupBy("run_id").agg(F.count_if(~F.col("valid")).alias("rejects")).orderBy(F.desc("rejects"), F.desc("run_id"))
        run_id = getattr(worst.first(), "run_id", -1)
    undone = _rewritten_by(typed, stored, run_id).select(
        "id", F.col("before").isNull().alias("removed"), *(F.col(f"before.{c}").alias(c) for c in REPO_COLUMNS[1:]))
    undone = _stored(undone, f"{run_dir}/undone")
    kept = _merged(typed, stored).join(undone.select("id"), "id", "left_anti")
    restored = undone.where("not removed").select(*REPO_COLUMNS)
    VersionedTable(spark, f"{run_dir}/repos").write(kept.select(*REPO_COLUMNS).unionByName(restored))
    return undone


def gold_refresh(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Bring the gold tables up to date after the last nightly run, for the languages it changed.

    Only repositories of these languages are read for the new statistics. A
    language's count before the run follows from the count after it and the
    repositories that entered or left. Gold rows of other languages are kept.
    """
    run_dir = new_run_dir(spark, "gold_refresh")
    typed, stored = _typed_feed(spark, data_dir, run_dir), snapshot(spark, data_dir)
    last_run = typed.agg(F.max("run_id")).first()[0]
    gold = {name: VersionedTable(spark, f"{run_dir}/{name}") for name in ("lang_stats", "top_repos_by_language")}
    before = enrich.silver_enrich(_merged(typed.where(F.col("run_id") != last_run), stored), as_of_column(spark, as_of))
    gold["lang_stats"].write(reports.language_stats(before))
    gold["top_repos_by_language"].write(reports.top_by_language(before))

    moved = _rewritten_by(typed, stored, -1 if last_run is None else last_run)
    filled = {side: fill_language(f"{side}.language") for side in ("before", "now")}
    same = F.col("before").isNotNull() & (filled["before"] == filled["now"])
    for column in _GOLD_INPUTS[1:]:
        same = same & F.col(f"before.{column}").eqNullSafe(F.col(f"now.{column}"))
    steps = F.array(
        F.struct(filled["now"].alias("language"), F.lit(1).alias("step")),
        F.struct(F.when(F.col("before").isNotNull(), filled["before"]).alias("language"), F.lit(-1).alias("step")))
    changed = moved.where(~same).select(F.inline(steps)).where("language is not null")
    changed = _stored(changed.groupBy("language").agg(F.sum("step").alias("gained")), f"{run_dir}/changed_languages")

    after = enrich.silver_enrich(_merged(typed, stored), as_of_column(spark, as_of))
    after = _stored(after.join(changed, "language", "left_semi"), f"{run_dir}/changed_repos")
    stats = reports.language_stats(after)
    for name, rows in (("lang_stats", stats), ("top_repos_by_language", reports.top_by_language(after))):
        table = gold[name]
        table.write(table.read().join(changed, "language", "left_anti").unionByName(rows))
    count = F.coalesce("repo_count", F.lit(0)).cast("bigint")
    return changed.join(stats, "language", "left").select(
        "language", (count - F.col("gained")).alias("repos_before"), count.alias("repo_count"),
        "avg_stars", "max_stars", "avg_fork_ratio")


def lang_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-language gold statistics as they stood after every nightly run.

    Each state of a repository holds from one run to the run before its next
    state. States are summed per language and span of runs first, so only
    these few sums are spread over the runs they hold for.
    """
    run_dir = new_run_dir(spark, "lang_stats_history")
    typed = _typed_feed(spark, data_dir, run_dir)
    # One row per night: small enough for one window.
    runs = typed.select("run_id").distinct().withColumn("run_no", F.row_number().over(Window.orderBy("run_id")))
    runs = _stored(runs, f"{run_dir}/runs")
    last = runs.agg(F.max("run_no")).first()[0] or 0
    state = F.struct(FEED_KEY, "language", "stargazers_count", "forks_count")
    nightly = typed.where("valid").join(runs, "run_id").groupBy("id", "run_no").agg(F.max(state).alias("state"))
    stored = snapshot(spark, data_dir).withColumn(FEED_KEY, F.lit(None).cast("bigint"))
    states = nightly.unionByName(stored.select("id", F.lit(0).alias("run_no"), state.alias("state")))
    in_time = Window.partitionBy("id").orderBy("run_no")
    stars, ratio = F.col("state.stargazers_count"), fork_ratio("state.forks_count", "state.stargazers_count", 3)
    spans = states.select(
        F.greatest("run_no", F.lit(1)).alias("since"),
        (F.lead("run_no", 1, last + 1).over(in_time) - 1).alias("until"),
        # A run may land records that arrived before those of an earlier run.
        F.max("state").over(in_time).alias("state"),
    ).where("since <= until")
    spans = spans.select("since", "until", fill_language("state.language").alias("language"), stars.alias("stars"),
                         F.round(ratio * reports.RATIO_SCALE).cast("bigint").alias("ratio"))
    sums = spans.groupBy("since", "until", "language").agg(
        F.count("*").alias("n"), F.sum(F.col("stars").cast("decimal(38,0)")).alias("stars"), F.count("stars").alias("n_stars"),
        F.max("stars").alias("top"), F.sum("ratio").alias("ratios"), F.count("ratio").alias("n_ratios"))
    nights = sums.withColumn("run_no", F.explode(F.sequence("since", "until"))).join(runs, "run_no")
    return nights.groupBy("run_id", "language").agg(
        F.sum("n").alias("repo_count"),
        round_ratio(F.sum("stars"), F.sum("n_stars"), 0).alias("avg_stars"),
        F.max("top").alias("max_stars"),
        round_ratio(F.sum("ratios"), F.sum("n_ratios"), 3, num_scale=3).alias("avg_fork_ratio"))


def nightly_backfill(spark: SparkSession, data_dir: str, store_root: str | None = None, as_of: str | datetime | None = None,
                     raise_on_failure: bool = True) -> DataFrame:
    """Rebuild the repository table by replaying all nights, each from the bookmark the night before left.

    A night's bookmark is the greatest update time it loaded, times after its
    last fetch left aside. It never moves back, so all bookmarks are running
    maxima over the nights and every night is loaded at once. The table and
    the last bookmark are published if all checks pass; the rebuilt table is
    returned either way. Each night's counts go to the ``nights`` dataset and
    rejects to ``quarantine`` in the run's work folder.
    """
    run_dir = new_run_dir(spark, "nightly_backfill")
    typed = _typed_feed(spark, data_dir, run_dir)
    typed.where("not valid").dropDuplicates([FEED_KEY]).select(
        FEED_KEY, "run_id", "page", "pos", F.col("reject_id").alias("id"), v.ERRORS, "record").write.parquet(f"{run_dir}/quarantine")

    night = Window.orderBy("run_id")  # one row per night
    fetched = _stored(typed.groupBy("run_id").agg(F.max("fetched_at").cast("timestamp").alias("fetched")), f"{run_dir}/fetched")
    newest = typed.where("valid").join(fetched, "run_id").where("updated_at <= fetched").groupBy("run_id").agg(
        F.max("updated_at").alias("newest"))
    marks = fetched.join(newest, "run_id", "left").select(
        "run_id", F.max("newest").over(night).alias("bookmark"),
        F.max("newest").over(night.rowsBetween(Window.unboundedPreceding, -1)).alias("since"))
    marks = _stored(marks, f"{run_dir}/bookmarks")

    valid = typed.where("valid").join(marks, "run_id")
    taken = F.coalesce(F.col("updated_at") >= F.col("since"), F.lit(True))
    counts = valid.select("run_id", FEED_KEY, taken.alias("taken")).distinct().groupBy("run_id").agg(
        F.count("*").alias("valid"), F.count_if("taken").alias("loaded"))
    counts = marks.join(counts, "run_id", "left").na.fill(0, ["valid", "loaded"])
    counts.select("run_id", "valid", (F.col("valid") - F.col("loaded")).alias("skipped"), "loaded", "bookmark").write.parquet(f"{run_dir}/nights")

    columns = ["run_id", *REPO_COLUMNS[1:]]
    rebuilt = merge.last_write_wins(valid.where(taken), "id", order=("run_id", FEED_KEY), columns=columns)
    rebuilt = _stored(rebuilt, f"{run_dir}/rebuilt")
    report = quality.quality_report(rebuilt, as_of_column(spark, as_of)).collect()
    failed = quality.failures(report)
    if not failed:
        store = RepoStore(spark, store_root or f"{run_dir}/store")
        store.repos.publish(store.repos.stage_upsert(rebuilt.select(*REPO_COLUMNS)))
        bookmark = marks.agg(F.max("bookmark").alias("value")).select(F.lit(FEED_BOOKMARK).alias("source_key"), "value")
        store.bookmarks.write(incremental.parse_bookmarks(bookmark))
    elif raise_on_failure:
        raise quality.QualityCheckError(failed)
    return rebuilt


def retire_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories whose full name another one has taken over, with the new holder.

    An upsert by id never removes a deleted repository; its name turning up
    under another id gives it away. The last arrival with a name holds it;
    names differing only in the case of A to Z are the same. The table
    without the retired rows is written as a new version, and they are kept apart.
    """
    run_dir = new_run_dir(spark, "retire_replaced")
    typed = _typed_feed(spark, data_dir, run_dir).where("valid")
    winners = merge.last_write_wins(typed, "id", order=(FEED_KEY,), columns=[FEED_KEY, *REPO_COLUMNS[1:]])
    stored = snapshot(spark, data_dir).select(*REPO_COLUMNS, F.lit(None).cast("bigint").alias(FEED_KEY))
    table = _stored(merge.keyed_upsert(stored, winners, "id"), f"{run_dir}/merged")
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    named = table.where("full_name <> ''").withColumn("same_name", F.translate("full_name", upper, upper.lower()))
    arrived = F.when(F.col(FEED_KEY).isNotNull(), F.struct(FEED_KEY, "id"))
    holders = named.groupBy("same_name").agg(F.max(arrived).alias("holder"), F.count("*").alias("n")).where("n > 1 and holder is not null")
    retired = named.join(holders, "same_name").where(F.col("id") != F.col("holder.id")).select(
        "id", "full_name", F.col("holder.id").alias("replaced_by"))
    retired = _stored(retired, f"{run_dir}/retired")
    VersionedTable(spark, f"{run_dir}/repos").write(table.select(*REPO_COLUMNS).join(retired.select("id"), "id", "left_anti"))
    return retired
