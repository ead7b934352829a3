"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one ``<table>.parquet`` per raw table.  Jobs whose
result is a study table write it under the session's shared folder
(``spark.checkpoint.dir``) and return the written table.  Intermediates read
by several stages (the panel, the aligned episodes) are written once per
job and read back, which cuts lineage and avoids recomputing the feeds.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.operators import broadcast_if_small
from eventpanel.plans import (
    align,
    article_base,
    company_names,
    episodes,
    export,
    intervals,
    news,
    panel,
    regression,
    releases,
    returns,
    shifts,
)
from eventpanel.sources.deliveries import read_delivered, read_delivered_periods, read_screen_shares
from eventpanel.sources.store import materialize, write_parquet, write_split
from eventpanel.sources.tables import check_schema, new_run_dir, read_table


class Study:
    """Lazily derived study tables of one job run over one input folder.

    ``reuse`` names the intermediates that the job reads in several stages;
    each of those is written once under the run folder and read back, so the
    raw feeds behind it are scanned once.  Every other intermediate stays
    part of one logical plan, so a job that reads the panel once never
    writes it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job: str, reuse: Iterable[str] = ()):
        self.spark = spark
        self.data_dir = data_dir
        self.reuse = frozenset(reuse)
        self.run_dir = new_run_dir(spark, job)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate named in ``reuse`` once and read it back."""
        if name not in self.reuse:
            return df
        return materialize(self.spark, df, f"{self.run_dir}/{name}")

    @cached_property
    def episodes(self) -> DataFrame:
        return self.keep(episodes.build_episodes(self.raw("conflict_years")), "episodes")

    @cached_property
    def indices(self) -> DataFrame:
        return panel.clean_indices(self.raw("index_quotes"))

    @cached_property
    def quotes(self) -> DataFrame:
        return panel.ingest_quotes(self.raw("quotes_domestic"), self.raw("quotes_foreign")).table

    @cached_property
    def panel(self) -> DataFrame:
        built = panel.build_price_panel(
            self.raw("company_screen"),
            self.raw("index_quotes"),
            self.raw("quotes_domestic"),
            self.raw("quotes_foreign"),
        )
        return self.keep(built, "panel")

    @cached_property
    def calendar(self) -> DataFrame:
        return panel.trading_calendar(self.indices, self.panel)

    @cached_property
    def markets(self) -> DataFrame:
        return align.panel_markets(self.panel)

    @cached_property
    def aligned(self) -> DataFrame:
        built = align.align_episodes(self.episodes, self.markets, self.calendar)
        return self.keep(built, "aligned")

    @cached_property
    def event_panel(self) -> DataFrame:
        return align.event_panel(self.panel, self.aligned)

    @cached_property
    def coverage(self) -> DataFrame:
        return self.raw("news_coverage")

    @cached_property
    def articles(self) -> DataFrame:
        return self.raw("news_articles")

    @cached_property
    def current_articles(self) -> DataFrame:
        return news.current_articles(self.articles)

    @cached_property
    def counted_articles(self) -> DataFrame:
        """Current articles with no more than counting them per conflict and day takes."""
        return news.current_articles(self.articles, "conflict_id", "published_at")

    @cached_property
    def company_returns(self) -> DataFrame:
        return self.keep(returns.company_daily_returns(self.panel), "company_returns")

    @cached_property
    def index_returns(self) -> DataFrame:
        return self.keep(returns.index_daily_returns(self.indices), "index_returns")

    @cached_property
    def event_windows(self) -> DataFrame:
        return self.keep(returns.event_window_panel(self.aligned, self.panel), "event_windows")

    @cached_property
    def onset_groups(self) -> DataFrame:
        """Episodes that share their onset days, and so their fits and returns."""
        return self.keep(returns.onset_groups(self.aligned, "conflict_episode_id", "zero_episode"), "onset_groups")

    @cached_property
    def episode_groups(self) -> DataFrame:
        """The same for whole episode ids, whatever their zero rows."""
        known = self.aligned.where(F.col("conflict_episode_id").isNotNull())
        return self.keep(returns.onset_groups(known, "conflict_episode_id"), "episode_groups")

    @cached_property
    def group_panel(self) -> DataFrame:
        """Company-days on which a group of episodes lands."""
        landings = returns.group_landings(self.onset_groups).withColumnRenamed("start_trading_date", "trading_date")
        landings = broadcast_if_small(landings, returns.MAX_BROADCAST_DAYS)
        return self.panel.select("company_ticker", "index_name", "country", "trading_date").join(landings, ["country", "trading_date"])

    @cached_property
    def group_fits(self) -> DataFrame:
        return self.keep(returns.market_model_fit(self.group_panel, self.company_returns, self.index_returns), "group_fits")

    @cached_property
    def group_abnormal(self) -> DataFrame:
        landings = returns.group_landings(self.onset_groups)
        return returns.abnormal_returns(self.group_fits, landings, self.panel, self.company_returns, self.index_returns)

    @cached_property
    def fits(self) -> DataFrame:
        return returns.for_each_episode(self.group_fits, self.onset_groups)

    @cached_property
    def abnormal(self) -> DataFrame:
        return returns.for_each_episode(self.group_abnormal, self.onset_groups)

    @cached_property
    def group_cars(self) -> DataFrame:
        landings = returns.group_landings(self.onset_groups)
        return returns.cumulative_abnormal_returns(self.group_fits, landings, self.panel, self.company_returns, self.index_returns)


class DeliveredStudy(Study):
    """A study whose conflict years, arms screen and news coverage come from delivered workbooks."""

    @cached_property
    def delivered(self) -> dict[str, DataFrame]:
        return {
            name: materialize(self.spark, read_delivered(self.spark, self.data_dir, name), f"{self.run_dir}/{name}")
            for name in ("conflict_years", "company_screen", "news_coverage")
        }

    def raw(self, name: str) -> DataFrame:
        return self.delivered[name] if name in self.delivered else super().raw(name)


class ReturnStudy(Study):
    """A study of returns, whose panel holds no more than they take.

    The companies' returns are not written: read back, they would have to be
    brought together by company once more.
    """

    @cached_property
    def panel(self) -> DataFrame:
        built = panel.build_price_panel(*map(self.raw, ("company_screen", "index_quotes", "quotes_domestic", "quotes_foreign")))
        return self.keep(built.select("company_ticker", "trading_date", "country", "index_name", "company_price"), "panel")

    @cached_property
    def company_returns(self) -> DataFrame:
        return returns.company_daily_returns(returns.by_company(self.panel.select("company_ticker", "trading_date", "company_price")))


# Intermediates read twice by the abnormal-return jobs: the panel (returns,
# fits, windows), the groups of episodes (fits, windows, results) and the
# index returns (model fits, abnormal returns).
RETURN_INPUTS = ("panel", "onset_groups", "index_returns")


def _study(spark: SparkSession, data_dir: str, job: str, reuse: Iterable[str] = ()) -> Study:
    return Study(spark, data_dir, job, reuse)


# --- Episodes -------------------------------------------------------------


def build_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the episodes table: precisely dated conflict-episode onsets."""
    s = _study(spark, data_dir, "build_episodes")
    return materialize(spark, s.episodes, f"{s.run_dir}/episodes")


def resolve_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept episode row's onset date, precision, first year and gap."""
    return episodes.resolve_onsets(read_table(spark, data_dir, "conflict_years"))


def zero_episode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra onset rows at a conflict's own start, before the precision filter."""
    return episodes.zero_episode_rows(read_table(spark, data_dir, "conflict_years"))


def ingest_conflict_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the schema, set aside invalid conflict-years, write and return the typed rows."""
    check_schema(spark, data_dir, "conflict_years", episodes.USED_COLUMNS)
    s = _study(spark, data_dir, "ingest_conflict_years")
    return write_split(spark, episodes.ingest_conflict_years(s.raw("conflict_years")), s.run_dir)


def current_conflict_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per conflict-year from the latest release; set aside unresolved ones."""
    s = _study(spark, data_dir, "current_conflict_years")
    current, unresolved = episodes.current_conflict_years(s.raw("conflict_years"))
    write_parquet(unresolved, f"{s.run_dir}/set_aside")
    return materialize(spark, current, f"{s.run_dir}/table")


def conflicting_conflict_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflict-years delivered more than once with different values."""
    return episodes.conflicting_conflict_years(read_table(spark, data_dir, "conflict_years"))


def episode_runs_from_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive active years per conflict with their onset dates."""
    return episodes.episode_runs_from_years(read_table(spark, data_dir, "conflict_years"))


def episodes_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated onsets per region text and onset year."""
    return episodes.episodes_by_region_year(_study(spark, data_dir, "episodes_by_region_year").episodes)


def episode_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode keys held by more than one episode row."""
    return episodes.episode_id_collisions(_study(spark, data_dir, "episode_id_collisions").episodes)


def state_conflict_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """States linked through multi-state conflict locations, grouped into components."""
    return episodes.state_conflict_components(read_table(spark, data_dir, "conflict_years"))


# --- Price panel ----------------------------------------------------------


def build_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the screened company-day price panel with index closes."""
    s = _study(spark, data_dir, "build_price_panel")
    return materialize(spark, s.panel, f"{s.run_dir}/panel")


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack both quote feeds, set aside unusable rows, write and return the typed quotes."""
    s = _study(spark, data_dir, "ingest_quotes")
    return write_split(spark, panel.ingest_quotes(s.raw("quotes_domestic"), s.raw("quotes_foreign")), s.run_dir)


def ingest_index_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside index rows with unreadable dates, write and return the typed closes."""
    s = _study(spark, data_dir, "ingest_index_quotes")
    return write_split(spark, panel.ingest_index_quotes(s.raw("index_quotes")), s.run_dir)


def ingest_company_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside screen rows with unreadable shares, write and return the typed screen."""
    s = _study(spark, data_dir, "ingest_company_screen")
    return write_split(spark, panel.ingest_company_screen(s.raw("company_screen")), s.run_dir)


def screen_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with at least half their sales in arms."""
    return panel.screen_companies(read_table(spark, data_dir, "company_screen"))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which each market traded."""
    return _study(spark, data_dir, "trading_calendar").calendar


def panel_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets of the panel with companies and rows."""
    return panel.panel_countries(_study(spark, data_dir, "panel_countries").panel)


def quotes_without_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel company-days whose market has no index row that day."""
    return panel.quotes_without_index(_study(spark, data_dir, "quotes_without_index").panel)


def unscreened_quoted_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted companies the screen drops, with the reason."""
    s = _study(spark, data_dir, "unscreened_quoted_companies")
    return panel.unscreened_quoted_companies(s.quotes, s.raw("company_screen"))


def screen_names_without_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen names matching no quoted name exactly, with any near match."""
    s = _study(spark, data_dir, "screen_names_without_quotes")
    return panel.screen_names_without_quotes(s.raw("company_screen"), s.raw("quotes_domestic"), s.raw("quotes_foreign"))


def company_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted names within two edits of screen names that match no quote exactly."""
    s = _study(spark, data_dir, "company_name_matches")
    screen, feeds = s.raw("company_screen"), (s.raw("quotes_domestic"), s.raw("quotes_foreign"))
    quoted = panel.stack_quote_feeds(*[f.select("company_name") for f in feeds]).distinct()
    return company_names.company_name_matches(
        panel.screen_names_without_quotes(screen, *feeds), quoted.join(screen, "company_name", "left_anti"), s.quotes
    )


def duplicate_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days quoted more than once across both feeds."""
    return panel.duplicate_quote_rows(_study(spark, data_dir, "duplicate_quote_rows").quotes)


def index_fanout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-days with more than one index row."""
    return panel.index_fanout_days(_study(spark, data_dir, "index_fanout_days").indices)


def quote_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days delivered by both feeds and whether their prices agree."""
    s = _study(spark, data_dir, "quote_feed_overlap")
    return panel.quote_feed_overlap(s.raw("quotes_domestic"), s.raw("quotes_foreign"))


def panel_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market-day: companies, priced companies and index presence."""
    return panel.panel_daily_completeness(_study(spark, data_dir, "panel_daily_completeness").panel)


def company_listing_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last panel day and day counts per ticker."""
    return panel.company_listing_spans(_study(spark, data_dir, "company_listing_spans").panel)


def market_closed_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays without any index row inside each market's span."""
    return panel.market_closed_weekdays(_study(spark, data_dir, "market_closed_weekdays").indices)


# --- Alignment and event panel ---------------------------------------------


def episode_market_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every episode paired with every panel market."""
    s = _study(spark, data_dir, "episode_market_pairs")
    return align.episode_market_pairs(
        s.episodes.select("conflict_episode_id", "zero_episode", "start_date3"), s.markets
    )


def align_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each episode's first trading day on or after its onset in each market (3-day tolerance)."""
    return _study(spark, data_dir, "align_episodes", reuse=("panel",)).aligned


def build_event_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the panel joined with the episodes landing on each market-day."""
    s = _study(spark, data_dir, "build_event_panel", reuse=("panel",))
    return materialize(spark, s.event_panel, f"{s.run_dir}/event_panel")


def onset_rollover_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far episodes roll forward to a trading day, per market."""
    return align.onset_rollover_stats(_study(spark, data_dir, "onset_rollover_stats", reuse=("panel",)).aligned)


def episodes_per_market_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed onsets per market and year by type and intensity."""
    return align.episodes_per_market_year(_study(spark, data_dir, "episodes_per_market_year", reuse=("panel",)).aligned)


def episodes_in_home_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned onsets whose conflict location names the market."""
    return align.episodes_in_home_market(_study(spark, data_dir, "episodes_in_home_market", reuse=("panel",)).aligned)


def overlapping_event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of a market's event days within 30 days of one another."""
    return align.overlapping_event_clusters(_study(spark, data_dir, "overlapping_event_clusters", reuse=("panel",)).aligned)


def confounded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of episodes whose event windows overlap for the same company."""
    s = _study(spark, data_dir, "confounded_events", reuse=("panel", "episode_groups"))
    return align.confounded_events(returns.window_stretches(s.episode_groups, s.panel), s.episode_groups)


def company_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes landing on each ticker's trading days."""
    return align.company_event_counts(_study(spark, data_dir, "company_event_counts", reuse=("panel",)).event_panel)


# --- News -------------------------------------------------------------------


def build_news_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the panel joined with the coverage rows of each date."""
    s = _study(spark, data_dir, "build_news_panel")
    return materialize(spark, news.news_panel(s.panel, s.coverage), f"{s.run_dir}/news_panel")


def ingest_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the coverage sheet to one row per episode-day; set aside conflicting rows."""
    s = _study(spark, data_dir, "ingest_news_coverage")
    validated, conflicting = news.ingest_news_coverage(s.coverage)
    write_parquet(conflicting, f"{s.run_dir}/set_aside")
    return materialize(spark, validated, f"{s.run_dir}/table")


def ingest_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one current record per article."""
    s = _study(spark, data_dir, "ingest_news_articles")
    return materialize(spark, s.current_articles, f"{s.run_dir}/articles")


def daily_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per episode and day over the 61 days around each onset."""
    s = _study(spark, data_dir, "daily_article_counts")
    return news.daily_article_counts(s.episodes, s.counted_articles)


def coverage_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of daily counts before and after each onset."""
    s = _study(spark, data_dir, "coverage_baselines")
    return news.coverage_baselines(news.daily_article_counts(s.episodes, s.counted_articles))


def build_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the coverage sheet rebuilt from the article feed."""
    s = _study(spark, data_dir, "build_news_coverage", reuse=("episodes",))
    return materialize(spark, news.build_news_coverage(s.episodes, s.counted_articles), f"{s.run_dir}/coverage")


def unofficial_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest pre-onset spike day per episode and multiplier."""
    return news.unofficial_onsets(read_table(spark, data_dir, "news_coverage"))


def coverage_spike_onsets_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onsets found in the rebuilt coverage, rolled to each market's next trading day."""
    s = _study(spark, data_dir, "coverage_spike_onsets_aligned", reuse=("episodes", "panel"))
    onsets = news.unofficial_onsets(news.build_news_coverage(s.episodes, s.counted_articles))
    return news.spike_onsets_aligned(onsets, s.markets, s.calendar)


def unofficial_event_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows on which a news-based onset lands after rolling to a trading day."""
    s = _study(spark, data_dir, "unofficial_event_panel", reuse=("panel",))
    return news.unofficial_event_panel(news.unofficial_onsets(s.coverage), s.markets, s.calendar, s.panel)


def episode_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per episode: coverage held by the sheet and its peak."""
    return news.episode_coverage_summary(read_table(spark, data_dir, "news_coverage"))


def coverage_figures_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage rows whose provider figures contradict themselves."""
    return news.coverage_figures_check(read_table(spark, data_dir, "news_coverage"))


def coverage_provider_vs_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider daily counts against counts rebuilt from the article feed."""
    s = _study(spark, data_dir, "coverage_provider_vs_feed", reuse=("episodes",))
    return news.coverage_provider_vs_feed(s.coverage, news.build_news_coverage(s.episodes, s.counted_articles))


def news_days_off_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage rows the news panel loses for lack of a panel day."""
    s = _study(spark, data_dir, "news_days_off_calendar")
    return news.news_days_off_calendar(s.coverage, s.panel)


def episodes_with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated episode: coverage days and markets it landed in."""
    s = _study(spark, data_dir, "episodes_with_news", reuse=("episodes", "panel"))
    return news.episodes_with_news(s.episodes, s.coverage, s.aligned)


def late_article_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of deliveries arriving more than a day late, per publication day."""
    return news.late_article_share(read_table(spark, data_dir, "news_articles"))


def article_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles delivered in more than one version."""
    return news.article_corrections(read_table(spark, data_dir, "news_articles"))


def news_since_last_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflict news that reached each market on a trading day or the closed days before it."""
    s = _study(spark, data_dir, "news_since_last_trading_day")
    return news.news_since_last_trading_day(s.counted_articles, s.calendar)


def coverage_shift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a conflict's coverage has lastingly risen, and their lead over the spike rule."""
    s = _study(spark, data_dir, "coverage_shift_alarms")
    daily = materialize(spark, news.daily_distinct_articles(s.articles), f"{s.run_dir}/daily")
    return shifts.coverage_shift_alarms(daily, news.spike_alerts(daily))


def fold_article_changelog(spark: SparkSession, data_dir: str, base_dir: str | None = None) -> DataFrame:
    """Fold the article deliveries into a base table of current articles, year by year; return what each fold changed.

    With a ``base_dir``, years already folded there are kept; by default each
    run writes to a new folder.
    """
    s = _study(spark, data_dir, "fold_article_changelog")
    return article_base.fold_articles(spark, s.articles, base_dir or f"{s.run_dir}/base")


def language_mix_per_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of each conflict's coverage."""
    return news.language_mix_per_conflict(news.current_articles(read_table(spark, data_dir, "news_articles"), "conflict_id", "language"))


def top_outlets_per_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five outlets with most articles per conflict."""
    return news.top_outlets_per_conflict(news.current_articles(read_table(spark, data_dir, "news_articles"), "conflict_id", "outlet"))


def approx_distinct_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct outlets and exact distinct articles per conflict."""
    return news.approx_distinct_outlets(read_table(spark, data_dir, "news_articles"))


def approx_coverage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily article counts per conflict."""
    daily = news.daily_distinct_articles(read_table(spark, data_dir, "news_articles"))
    return news.approx_coverage_quantiles(daily)


# --- Returns ------------------------------------------------------------------


def company_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns of each ticker between consecutive priced days."""
    return returns.company_daily_returns(_study(spark, data_dir, "company_daily_returns").panel)


def index_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns of each market index."""
    return _study(spark, data_dir, "index_daily_returns").index_returns


def arms_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return of each market's arms makers as one portfolio weighted by market value."""
    s = _study(spark, data_dir, "arms_portfolio_returns", reuse=("panel",))
    return returns.arms_portfolio_returns(s.panel, s.company_returns)


def extreme_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days with a return beyond 50% either way."""
    return returns.extreme_price_moves(_study(spark, data_dir, "extreme_price_moves").panel)


def panel_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than a week between consecutive panel days of a ticker."""
    return returns.panel_price_gaps(_study(spark, data_dir, "panel_price_gaps").panel)


def largest_companies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest tickers by market value per day."""
    return returns.largest_companies_by_day(_study(spark, data_dir, "largest_companies_by_day").panel)


def event_window_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker prices on the ten trading days around each landed episode."""
    return _study(spark, data_dir, "event_window_panel", reuse=("panel",)).event_windows


def market_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-model intercept, slope and fit per ticker and event."""
    return ReturnStudy(spark, data_dir, "market_model_fit", RETURN_INPUTS).fits


def panel_with_abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the event panel with each row's market model and abnormal return."""
    s = _study(spark, data_dir, "panel_with_abnormal_returns", reuse=("panel", "company_returns", "index_returns"))
    extended = returns.panel_with_abnormal_returns(s.event_panel, s.company_returns, s.index_returns)
    return materialize(spark, extended, f"{s.run_dir}/panel_with_abnormal_returns")


def abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily abnormal returns around each event."""
    return ReturnStudy(spark, data_dir, "abnormal_returns", RETURN_INPUTS).abnormal


def cumulative_abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative abnormal returns over short windows per ticker and event."""
    s = ReturnStudy(spark, data_dir, "cumulative_abnormal_returns", RETURN_INPUTS)
    return returns.for_each_episode(s.group_cars, s.onset_groups)


def car_by_news_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cumulative abnormal returns of events with and without a prior news spike."""
    s = ReturnStudy(spark, data_dir, "car_by_news_spike", RETURN_INPUTS)
    return returns.car_by_news_spike(s.group_cars, s.onset_groups, news.unofficial_onsets(s.coverage))


def news_spike_vs_official_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether shares react when news coverage first spikes or only at the official onset."""
    s = ReturnStudy(spark, data_dir, "news_spike_vs_official_reaction", ("episodes", *RETURN_INPUTS))
    onsets = materialize(spark, news.unofficial_onsets(news.build_news_coverage(s.episodes, s.counted_articles)), f"{s.run_dir}/onsets")
    landings = returns.group_landings(s.onset_groups)
    return returns.news_spike_vs_official_reaction(
        s.group_panel,
        returns.cumulative_abnormal_returns(s.group_fits, landings, s.panel, s.company_returns, s.index_returns, with_model=True),
        s.onset_groups,
        news.spike_onsets_aligned(onsets, s.markets, s.calendar),
        s.panel,
        s.company_returns,
        s.index_returns,
    )


def return_drivers_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How index returns, conflict onsets and news coverage move arms makers' daily returns, per market index."""
    s = _study(spark, data_dir, "return_drivers_regression", reuse=("panel",))
    rows = regression.return_observations(s.event_panel, s.company_returns, s.index_returns, s.coverage)
    return regression.return_drivers_regression(rows)


def pooled_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How market returns, onsets and news move arms makers' returns in all markets, with errors clustered by company and day."""
    s = _study(spark, data_dir, "pooled_return_regression", reuse=("panel",))
    rows = regression.pooled_observations(s.event_panel, s.company_returns, s.index_returns, s.coverage)
    return regression.pooled_return_regression(materialize(spark, rows, f"{s.run_dir}/observations"))


def onset_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cumulative abnormal returns around onsets with bootstrap intervals that resample onset days."""
    s = ReturnStudy(spark, data_dir, "onset_return_intervals", ("episodes", *RETURN_INPUTS))
    return intervals.onset_return_intervals(s.group_cars, s.episodes, s.onset_groups)


def car_significance_by_conflict_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation and t statistic of cumulative abnormal returns per window and conflict type."""
    s = ReturnStudy(spark, data_dir, "car_significance_by_conflict_type", ("episodes", *RETURN_INPUTS))
    return returns.car_significance(s.group_cars, s.onset_groups, s.episodes)


def market_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index returns on the trading days episodes land."""
    s = _study(spark, data_dir, "market_event_returns", reuse=("panel",))
    return returns.market_event_returns(s.aligned, s.index_returns)


def sampled_company_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 10% sample of each ticker's panel rows."""
    return returns.sampled_company_days(_study(spark, data_dir, "sampled_company_days").panel)


# --- Delivered workbooks ------------------------------------------------------


def ingest_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arms screen as delivered in workbooks, with the share of arms sales as a number."""
    return read_screen_shares(spark, data_dir)


def study_panel_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the event panel of the delivered workbooks, with each day's news coverage.

    The three tables read from the workbooks are written beside the panel.
    """
    s = DeliveredStudy(spark, data_dir, "study_panel_from_workbooks", reuse=("panel",))
    return materialize(spark, releases.with_daily_coverage(s.event_panel, s.coverage), f"{s.run_dir}/study_panel")


def episode_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the episodes as they were known at any time, from all deliveries of the conflict years."""
    run_dir = new_run_dir(spark, "episode_release_history")
    years = materialize(spark, read_delivered_periods(spark, data_dir, "conflict_years"), f"{run_dir}/conflict_years")
    return materialize(spark, releases.episode_history(years), f"{run_dir}/history")


def release_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes that the delivered release adds, drops or changes, and the panel rows each one has."""
    s = _study(spark, data_dir, "release_revision_impact", reuse=("panel", "episodes"))
    years = read_delivered(spark, data_dir, "conflict_years")
    revised = materialize(spark, episodes.build_episodes(years), f"{s.run_dir}/revised_episodes")
    revised_panel = align.event_panel(s.panel, align.align_episodes(revised, s.markets, s.calendar))
    return releases.revision_impact(s.episodes, revised, s.event_panel, revised_panel)


# --- Export -------------------------------------------------------------------


def export_study_tables(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the four study tables as delimited text folders; return their row counts.

    With a ``target_dir``, a rerun after a stop keeps the tables that are
    already there; by default each run writes to a new folder.
    """
    for name in ("conflict_years", "company_screen", "quotes_domestic", "quotes_foreign", "index_quotes", "news_coverage"):
        check_schema(spark, data_dir, name)
    s = _study(spark, data_dir, "export_study_tables", reuse=("episodes", "panel"))
    tables = {
        "episodes": s.episodes,
        "panel": s.panel,
        "event_panel": s.event_panel,
        "news_panel": news.news_panel(s.panel, s.coverage),
    }
    return export.write_study_tables(spark, tables, target_dir or f"{s.run_dir}/export", resume=target_dir is not None)


def ordered_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as one ordered delimited text folder; return rows with their position."""
    s = _study(spark, data_dir, "ordered_panel_export")
    return export.write_ordered_panel(spark, s.panel, f"{s.run_dir}/ordered_panel")
