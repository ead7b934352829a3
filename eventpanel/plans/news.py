"""News coverage: the content-analysis sheet, its rebuild from the article feed, and checks.

The article feed is the largest input.  Every measure here first reduces it
to one count per ``(conflict_id, day)`` with a map-side combined aggregate,
so a conflict holding a large share of the articles costs one row per day
downstream; the per-episode day grid (61 rows per episode) is joined to
those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.operators import asof_forward, broadcast_if_small, top_row_per_key
from eventpanel.sources.schemas import COVERAGE_MULTIPLIERS, NEWS_COVERAGE, PANEL_COLUMNS

RENAMED_NEWS_COLUMNS = ("conflict_episode_id", "conflict_id", "start_date3", "location")
NEWS_PANEL_COLUMNS = PANEL_COLUMNS + [
    f"{c}_news" if c in RENAMED_NEWS_COLUMNS else c
    for c in NEWS_COVERAGE.fieldNames()
    if c != "date"
]
COVERAGE_COLUMNS = NEWS_COVERAGE.fieldNames()


def prepare_news(coverage: DataFrame) -> DataFrame:
    """Coverage rows with the episode columns suffixed ``_news`` for joining onto the panel."""
    return coverage.withColumnsRenamed({c: f"{c}_news" for c in RENAMED_NEWS_COLUMNS})


def news_panel(panel: DataFrame, coverage: DataFrame) -> DataFrame:
    """Every panel row with each coverage row of the same calendar date, in any market.

    A panel row appears once per matching coverage row, or once with null
    news columns; coverage on days without panel rows reaches nothing.  A
    merge join puts rows of one date together; they repeat the same coverage
    rows, so the written table takes far less room.
    """
    news = prepare_news(coverage).withColumnRenamed("date", "__news_date").hint("merge")
    joined = panel.join(news, panel["trading_date"] == news["__news_date"], "left")
    return joined.select(*NEWS_PANEL_COLUMNS)


def ingest_news_coverage(coverage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(validated, conflicting)``: one row per episode and day, and the rows set aside.

    Exact repeats collapse; if rows of one ``(conflict_episode_id, date)``
    still differ, all of them are set aside.
    """
    distinct = coverage.distinct()
    variants = F.count(F.lit(1)).over(Window.partitionBy("conflict_episode_id", "date"))
    counted = distinct.withColumn("__variants", variants)
    validated = counted.where(F.col("__variants") == 1).drop("__variants")
    conflicting = counted.where(F.col("__variants") > 1).drop("__variants")
    return validated, conflicting


def normalise_language(c: Column | str) -> Column:
    """Trim white space and lower-case a language code; empty text gives null."""
    col = F.col(c) if isinstance(c, str) else c
    cleaned = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)


def current_articles(articles: DataFrame, *columns: str) -> DataFrame:
    """One row per article: its latest delivery, with the language normalised.

    With ``columns``, only these travel through the shuffle beside the keys,
    which spares the headlines in reports that only count.  The keep-latest aggregate combines on the map side, so repeated
    deliveries and corrections never gather in one task.
    """
    if columns:
        articles = articles.select("article_id", "received_at", *columns)
    latest = top_row_per_key(articles, ["article_id"], [F.col("received_at")], largest=True)
    return latest.withColumn("language", normalise_language("language")) if "language" in latest.columns else latest


def dated_episodes(episodes: DataFrame) -> DataFrame:
    """Distinct ``(conflict_episode_id, conflict_id, start_date3)`` with an onset, and its location."""
    return (
        episodes.where(F.col("start_date3").isNotNull())
        .groupBy("conflict_episode_id", "conflict_id", "start_date3")
        .agg(F.min("location").alias("location"))
    )


def articles_per_conflict_day(current: DataFrame) -> DataFrame:
    """Tagged articles per ``(conflict_id, date of publication)``."""
    return (
        current.where(F.col("conflict_id").isNotNull())
        .groupBy("conflict_id", F.to_date("published_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def daily_article_counts(episodes: DataFrame, current: DataFrame, window_days: int = 30) -> DataFrame:
    """Articles per episode and day for offsets ``-window_days`` to ``+window_days``.

    Days without articles give 0; an article counts for every episode of its
    conflict whose window holds its publication day.
    """
    if window_days < 0:
        raise ValueError("window_days must not be negative")
    grid = dated_episodes(episodes).select(
        "conflict_episode_id",
        "conflict_id",
        "start_date3",
        F.explode(F.sequence(F.lit(-window_days), F.lit(window_days))).alias("offset"),
    ).withColumn("date", F.date_add("start_date3", F.col("offset")))
    counts = articles_per_conflict_day(current)
    return grid.join(counts, ["conflict_id", "date"], "left").select(
        "conflict_episode_id",
        "conflict_id",
        "start_date3",
        "date",
        F.col("offset").cast("int").alias("offset"),
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("media_coverage"),
    )


def coverage_baselines(daily: DataFrame, window_days: int = 30) -> DataFrame:
    """Mean and sample deviation of daily counts before (-30..-1) and after (+1..+30) the onset."""
    before = F.col("offset").between(-window_days, -1)
    after = F.col("offset").between(1, window_days)
    count = F.col("media_coverage").cast("double")
    return daily.groupBy("conflict_episode_id").agg(
        F.avg(F.when(before, count)).alias("mean_before"),
        F.stddev_samp(F.when(before, count)).alias("sd_before"),
        F.avg(F.when(after, count)).alias("mean_after"),
        F.stddev_samp(F.when(after, count)).alias("sd_after"),
    )


def spike_columns(multipliers=COVERAGE_MULTIPLIERS) -> dict[str, Column]:
    """Spike rules (mean + k x sd) and strict-exceedance flags for each multiplier."""
    cols: dict[str, Column] = {}
    for suffix, k in multipliers:
        cols[f"rule_before{suffix}"] = F.col("mean_before") + F.lit(float(k)) * F.col("sd_before")
        cols[f"rule_after{suffix}"] = F.col("mean_after") + F.lit(float(k)) * F.col("sd_after")
    for suffix, _ in multipliers:
        cols[f"unofficial_before{suffix}"] = (
            F.when(F.col("media_coverage") > cols[f"rule_before{suffix}"], 1).otherwise(0).cast("int")
        )
        cols[f"news_dummy{suffix}"] = (
            F.when(F.col("media_coverage") > cols[f"rule_after{suffix}"], 1).otherwise(0).cast("int")
        )
    return cols


def build_news_coverage(episodes: DataFrame, current: DataFrame, window_days: int = 30) -> DataFrame:
    """The content-analysis sheet rebuilt from the article feed.

    Daily counts, the episode's location and baselines, spike rules and
    flags on every day of the window.
    """
    daily = daily_article_counts(episodes, current, window_days)
    baselines = coverage_baselines(daily, window_days)
    locations = dated_episodes(episodes).select("conflict_episode_id", "conflict_id", "start_date3", "location")
    rows = daily.join(locations, ["conflict_episode_id", "conflict_id", "start_date3"], "left").join(
        baselines, "conflict_episode_id", "left"
    )
    return rows.withColumns(spike_columns()).select(*COVERAGE_COLUMNS)


def _flags_long(coverage: DataFrame, prefix: str) -> DataFrame:
    """One row per coverage row and multiplier with that multiplier's flag."""
    pairs = ", ".join(f"{float(k)}D, {prefix}{s}" for s, k in COVERAGE_MULTIPLIERS)
    return coverage.selectExpr(
        "conflict_episode_id",
        "conflict_id",
        "start_date3",
        "date",
        f"stack({len(COVERAGE_MULTIPLIERS)}, {pairs}) AS (multiplier, flag)",
    )


def unofficial_onsets(coverage: DataFrame) -> DataFrame:
    """Per episode and multiplier, the earliest pre-onset day whose spike flag is set."""
    flagged = _flags_long(coverage, "unofficial_before").where(
        (F.col("flag") == 1) & (F.col("date") < F.col("start_date3"))
    )
    first = flagged.groupBy("conflict_episode_id", "multiplier").agg(
        F.min_by(F.struct("conflict_id", "start_date3", "date"), F.col("date")).alias("__first")
    )
    return first.select(
        "conflict_episode_id",
        F.col("__first.conflict_id").alias("conflict_id"),
        F.col("multiplier").cast("double").alias("multiplier"),
        F.col("__first.start_date3").alias("start_date3"),
        F.col("__first.date").alias("unofficial_date"),
        F.datediff("__first.start_date3", "__first.date").alias("days_before"),
    )


def spike_onsets_aligned(onsets: DataFrame, markets: DataFrame, calendar: DataFrame, tolerance_days: int = 3) -> DataFrame:
    """Each news-based onset in every market, rolled to the market's next trading day.

    ``difference_dates`` stays when the day is more than ``tolerance_days``
    away, while ``start_trading_date`` is then null.
    """
    return asof_forward(
        onsets.crossJoin(broadcast_if_small(markets)),
        calendar,
        by="country",
        event_date="unofficial_date",
        calendar_date="trading_date",
        out_date="start_trading_date",
        out_gap="difference_dates",
        tolerance_days=tolerance_days,
    ).select(
        "conflict_episode_id", "conflict_id", "multiplier", "start_date3", "unofficial_date", "days_before",
        "country", "start_trading_date", "difference_dates",
    )


def unofficial_event_panel(
    onsets: DataFrame, markets: DataFrame, calendar: DataFrame, panel: DataFrame, tolerance_days: int = 3
) -> DataFrame:
    """Panel rows on which a news-based onset lands after rolling to the next trading day."""
    pairs = onsets.select("conflict_episode_id", "multiplier", "unofficial_date").crossJoin(
        broadcast_if_small(markets)
    )
    rolled = asof_forward(
        pairs,
        calendar,
        by="country",
        event_date="unofficial_date",
        calendar_date="trading_date",
        out_date="landing_date",
        out_gap="difference_dates",
        tolerance_days=tolerance_days,
    ).where(F.col("landing_date").isNotNull())
    return panel.join(
        rolled.withColumnRenamed("landing_date", "trading_date"), ["country", "trading_date"]
    ).select(
        "trading_date",
        "company_ticker",
        "company_name",
        "country",
        "company_price",
        "index_price",
        "conflict_episode_id",
        "multiplier",
        "unofficial_date",
        F.col("difference_dates").cast("int").alias("difference_dates"),
    )


def episode_coverage_summary(coverage: DataFrame) -> DataFrame:
    """Per episode: days present, total and peak coverage, peak day, onset-day coverage, pre-onset spikes."""
    rows = coverage.distinct()
    before_spike = (F.col("date") < F.col("start_date3")) & (F.col("unofficial_before1_3") == 1)
    return rows.groupBy("conflict_episode_id").agg(
        F.count_distinct("date").alias("days_present"),
        F.sum("media_coverage").alias("total_coverage"),
        F.max("media_coverage").alias("peak_coverage"),
        F.min_by("date", F.struct(-F.col("media_coverage"), F.col("date"))).alias("peak_date"),
        F.max(F.when(F.col("date") == F.col("start_date3"), F.col("media_coverage"))).alias(
            "onset_coverage"
        ),
        F.count_distinct(F.when(before_spike, F.col("date"))).alias("pre_spike_days"),
    )


def _close(actual: Column, expected: Column, rel: float) -> Column:
    return (actual == expected) | (F.abs(actual - expected) <= F.lit(rel) * F.abs(expected))


def coverage_figures_check(coverage: DataFrame, rel_tolerance: float = 1e-6) -> DataFrame:
    """Coverage rows whose provider figures contradict themselves.

    Sixteen checks: each rule equals mean + k x sd (relative tolerance) and
    each flag is 1 exactly when the count strictly exceeds its rule.  A null
    in any value a check uses fails it.
    """
    rows = coverage.distinct()
    rule_checks: list[Column] = []
    flag_checks: list[Column] = []
    for suffix, k in COVERAGE_MULTIPLIERS:
        for side in ("before", "after"):
            rule = F.col(f"rule_{side}{suffix}")
            expected = F.col(f"mean_{side}") + F.lit(float(k)) * F.col(f"sd_{side}")
            rule_checks.append(_close(rule, expected, rel_tolerance))
        for flag_name, rule_name in (
            (f"unofficial_before{suffix}", f"rule_before{suffix}"),
            (f"news_dummy{suffix}", f"rule_after{suffix}"),
        ):
            exceeds = F.col("media_coverage") > F.col(rule_name)
            flag = F.col(flag_name)
            flag_checks.append((flag == F.when(exceeds, 1).otherwise(0)) & exceeds.isNotNull())

    def failures(checks: list[Column]) -> Column:
        total = F.lit(0)
        for ok in checks:
            total = total + F.when(F.coalesce(ok, F.lit(False)), 0).otherwise(1)
        return total

    return (
        rows.select(
            "conflict_episode_id",
            "date",
            failures(rule_checks).cast("int").alias("rule_failures"),
            failures(rule_checks + flag_checks).cast("int").alias("failed_checks"),
        )
        .where(F.col("failed_checks") > 0)
        .select("conflict_episode_id", "date", "failed_checks", "rule_failures")
    )


def coverage_provider_vs_feed(coverage: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Provider daily counts against counts rebuilt from the feed, per episode and day."""
    provider = (
        coverage.distinct()
        .groupBy("conflict_episode_id", "date")
        .agg(F.max("media_coverage").alias("provider_count"))
    )
    feed = rebuilt.groupBy("conflict_episode_id", "date").agg(F.max("media_coverage").alias("feed_count"))
    return provider.join(feed, ["conflict_episode_id", "date"], "full").select(
        "conflict_episode_id",
        "date",
        "provider_count",
        "feed_count",
        (F.col("feed_count") - F.col("provider_count")).alias("difference"),
    )


def news_days_off_calendar(coverage: DataFrame, panel: DataFrame) -> DataFrame:
    """Coverage rows lost by the news panel because no panel row has their date."""
    panel_days = panel.select(F.col("trading_date").alias("date")).distinct()
    return (
        coverage.join(panel_days, "date", "left_anti")
        .groupBy("conflict_episode_id")
        .agg(
            F.count(F.lit(1)).alias("lost_rows"),
            F.sum("media_coverage").alias("lost_coverage"),
        )
    )


def episodes_with_news(episodes: DataFrame, coverage: DataFrame, aligned: DataFrame) -> DataFrame:
    """Per dated episode id: coverage days in the sheet and markets it landed in."""
    ids = episodes.select("conflict_episode_id").where(F.col("conflict_episode_id").isNotNull()).distinct()
    news_days = coverage.groupBy("conflict_episode_id").agg(F.count_distinct("date").alias("news_days"))
    markets = (
        aligned.where(F.col("start_trading_date").isNotNull())
        .groupBy("conflict_episode_id")
        .agg(F.count_distinct("country").alias("aligned_markets"))
    )
    return (
        ids.join(news_days, "conflict_episode_id", "left")
        .join(markets, "conflict_episode_id", "left")
        .select(
            "conflict_episode_id",
            F.coalesce("news_days", F.lit(0)).cast("bigint").alias("news_days"),
            F.coalesce("aligned_markets", F.lit(0)).cast("bigint").alias("aligned_markets"),
        )
    )


def late_article_share(articles: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per publication day: deliveries, deliveries arriving over a day late, and their share."""
    late = F.col("received_at") > F.col("published_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    return (
        articles.groupBy(F.to_date("published_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count(F.when(late, 1)).alias("late"))
        .withColumn("late_share", F.col("late") / F.col("deliveries"))
    )


def article_corrections(articles: DataFrame) -> DataFrame:
    """Articles delivered in more than one distinct version."""
    return (
        articles.distinct()
        .groupBy("article_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            (F.count_distinct("headline") >= 2).alias("headline_changed"),
        )
        .where(F.col("versions") > 1)
    )


def language_mix_per_conflict(current: DataFrame) -> DataFrame:
    """Languages of each conflict's articles and their shares (summing to 1 per conflict)."""
    per_language = (
        current.where(F.col("conflict_id").isNotNull())
        .groupBy("conflict_id", F.coalesce("language", F.lit("unknown")).alias("language"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    total = F.sum("articles").over(Window.partitionBy("conflict_id"))
    return per_language.withColumn("share", F.col("articles") / total)


def top_outlets_per_conflict(current: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` outlets with most articles per conflict; ties by outlet text."""
    per_outlet = (
        current.where(F.col("conflict_id").isNotNull())
        .groupBy("conflict_id", "outlet")
        .agg(F.count_distinct("article_id").alias("articles"))
    )
    w = Window.partitionBy("conflict_id").orderBy(F.col("articles").desc(), F.col("outlet").asc())
    return (
        per_outlet.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("conflict_id", "rank", "outlet", "articles")
    )


def approx_distinct_outlets(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct outlets (HyperLogLog++) and exact distinct articles per conflict."""
    tagged = articles.where(F.col("conflict_id").isNotNull())
    # Apart, since an exact distinct count would build a sketch for each article.
    outlets = tagged.groupBy("conflict_id").agg(F.approx_count_distinct("outlet", rsd).cast("double").alias("outlets"))
    exact = tagged.groupBy("conflict_id").agg(F.count_distinct("article_id").alias("articles"))
    return outlets.join(exact, "conflict_id")


def daily_distinct_articles(articles: DataFrame) -> DataFrame:
    """Distinct articles per tagged conflict and publication day, over all deliveries."""
    return (
        articles.where(F.col("conflict_id").isNotNull())
        .select("conflict_id", F.to_date("published_at").alias("day"), "article_id")
        .distinct()
        .groupBy("conflict_id", "day")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def approx_coverage_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each conflict's non-zero daily counts."""
    return daily.groupBy("conflict_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("articles", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("articles", 0.9, accuracy).cast("double").alias("p90"),
    )


def spike_alerts(daily: DataFrame, trailing_days: int = 30, min_articles: int = 5, k: int = 2) -> DataFrame:
    """Days whose count is at least ``min_articles`` and above mean + k x sd of the trailing days.

    The baseline covers the ``trailing_days`` days before, a day without
    articles counting 0; sd is the sample deviation.  It moves along a
    conflict's days, of which there are no more than calendar days, whatever
    its share of the articles.  The threshold test runs on exact decimal sums.
    """
    before = Window.partitionBy("conflict_id").orderBy(F.unix_date("day")).rangeBetween(-trailing_days, -1)
    dated = F.col("conflict_id").isNotNull() & F.col("day").isNotNull()
    count = F.when(dated, F.col("articles").cast("decimal(18,0)"))
    summed = daily.withColumns({"s1": F.sum(count).over(before), "s2": F.sum(count * count).over(before)})
    d = trailing_days
    s1 = F.coalesce("s1", F.lit(0)).cast("decimal(18,0)")
    s2 = F.coalesce("s2", F.lit(0)).cast("decimal(36,0)")
    n = F.col("articles").cast("decimal(18,0)")
    # d^2 (d-1) var = d (d s2 - s1^2) / ... ; compare n - mean > k sd without rounding:
    # (d n - s1)^2 (d - 1) > k^2 d (d s2 - s1^2), with d n - s1 > 0.
    spread_sq = F.lit(d) * s2 - s1 * s1
    excess = F.lit(d) * n - s1
    above = (excess > 0) & (excess * excess * F.lit(d - 1) > F.lit(k * k * d) * spread_sq)
    return summed.where((n >= min_articles) & above).select(
        "conflict_id",
        "day",
        "articles",
        (s1.cast("double") / F.lit(float(d))).alias("baseline_mean"),
        F.sqrt(spread_sq.cast("double") / F.lit(float(d * (d - 1)))).alias("baseline_sd"),
    )


def news_since_last_trading_day(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Articles and conflicts in the news on each trading day and the closed days before it, per market.

    Markets mostly share their trading days, so the news of each span
    between two trading days is counted once, for all markets that have it.
    """
    previous = F.lag("trading_date").over(Window.partitionBy("country").orderBy("trading_date"))
    days = calendar.select("country", "trading_date", previous.alias("prev_trading_date"))
    days = days.withColumn("from_date", F.coalesce(F.date_add("prev_trading_date", 1), "trading_date"))
    spans = days.select("from_date", "trading_date").distinct()
    daily = (
        current.where("conflict_id is not null")
        .groupBy("conflict_id", F.to_date("published_at").alias("day"))
        .agg(F.count("*").alias("articles"))
    )
    counted = (
        spans.withColumn("day", F.explode(F.sequence("from_date", "trading_date")))
        .join(daily, "day")
        .groupBy("from_date", "trading_date")
        .agg(
            F.sum("articles").alias("articles"),
            F.sum(F.when(F.col("day") < F.col("trading_date"), F.col("articles"))).alias("closed_day_articles"),
            F.count_distinct("conflict_id").alias("conflicts"),
        )
    )
    figures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("articles", "closed_day_articles", "conflicts")]
    return days.join(counted, ["from_date", "trading_date"], "left").select("country", "trading_date", "prev_trading_date", *figures)
