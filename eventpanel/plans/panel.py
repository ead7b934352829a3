"""Screened company-day price panel, market indices and trading calendars.

Quotes are the large input (one row per company and trading day).  The
screen is small and enters as a semi-join the planner can broadcast; the
index closes (markets x days, fixed by the span) join on
``(trading_date, country)``.  No step reorders the panel; only an ordered
export sorts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions import (
    nan_to_null,
    parse_day_month_year,
    parse_decimal_text,
    parse_integer_text,
)
from eventpanel.operators import Split, split_usable
from eventpanel.sources.schemas import PANEL_COLUMNS

# Text that the spreadsheet exports write for an unreadable date.
DATE_SENTINEL = "#NAME?"
# The screen's token for an unknown share.
UNKNOWN_SHARE = ". ."
MEASURES = ["PX_LAST", "BOOK_VAL_PER_SH", "PX_TO_BOOK_RATIO", "CUR_MKT_CAP"]

QUOTE_COLUMNS = [
    "trading_date",
    "company_ticker",
    "company_name",
    "country",
    "otc",
    "px_last",
    "book_val_per_sh",
    "px_to_book_ratio",
    "cur_mkt_cap",
]


def stack_quote_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack quote feeds by column name (never position), keeping repeats."""
    stacked = feeds[0]
    for feed in feeds[1:]:
        stacked = stacked.unionByName(feed, allowMissingColumns=True)
    return stacked


def quote_checks() -> list[tuple[str, Column]]:
    """Reasons a raw quote row is unusable: (reason, condition true when bad)."""
    all_null = F.lit(True)
    for m in MEASURES:
        all_null = all_null & nan_to_null(m).isNull()
    return [
        ("date_missing", F.col("Dates").isNull()),
        ("date_sentinel", F.col("Dates") == DATE_SENTINEL),
        ("date_unreadable", parse_day_month_year("Dates").isNull()),
        ("all_measures_null", all_null),
    ]


def ingest_quotes(*feeds: DataFrame) -> Split:
    """Typed usable quotes and set-aside rows from the stacked feeds.

    Usable rows get ``trading_date`` parsed, NaN measures turned into null and
    text unchanged; rows with only a book value stay.
    """
    parts = split_usable(stack_quote_feeds(*feeds), quote_checks())
    typed = parts.table.select(
        parse_day_month_year("Dates").alias("trading_date"),
        "company_ticker",
        "company_name",
        "country",
        "otc",
        nan_to_null("PX_LAST").alias("px_last"),
        nan_to_null("BOOK_VAL_PER_SH").alias("book_val_per_sh"),
        nan_to_null("PX_TO_BOOK_RATIO").alias("px_to_book_ratio"),
        nan_to_null("CUR_MKT_CAP").alias("cur_mkt_cap"),
    )
    return parts._replace(table=typed)


def ingest_index_quotes(index_quotes: DataFrame) -> Split:
    """Index closes with readable dates, and the rest set aside.

    Null prices, null countries and repeated rows stay.
    """
    parts = split_usable(index_quotes, [("date_unreadable", parse_day_month_year("Dates").isNull())])
    typed = parts.table.select(
        parse_day_month_year("Dates").alias("trading_date"),
        "index_name",
        nan_to_null("PX_LAST").alias("index_price"),
        "country",
    )
    return parts._replace(table=typed)


def ingest_company_screen(screen: DataFrame) -> Split:
    """Typed screen rows, and rows whose share is unreadable set aside.

    ``arms_share`` is the share text read as a number, the unknown-share
    token giving null.  ``rank_2018`` is null unless plain digits.
    """
    share_text = F.col("arms_share_2018")
    unreadable = ~(share_text.isNull() | (share_text == UNKNOWN_SHARE) | parse_decimal_text(share_text).isNotNull())
    parts = split_usable(screen, [("share_unreadable", unreadable)])
    typed = parts.table.select(
        "company_name",
        "country_hq",
        parse_integer_text("rank_2018").alias("rank_2018"),
        "arms_sales_2018",
        parse_decimal_text(share_text).alias("arms_share"),
        "total_sales_2018",
    )
    return parts._replace(table=typed)


def screen_companies(screen: DataFrame, min_share: float = 50.0) -> DataFrame:
    """Distinct exact company names with a share of at least ``min_share`` percent.

    ``arms_share`` is the greatest passing share of the name.  An unknown or
    unreadable share never passes.
    """
    share = parse_decimal_text("arms_share_2018")
    return (
        screen.where(share >= min_share)
        .groupBy("company_name")
        .agg(F.max(share).alias("arms_share"))
    )


def clean_quotes(*feeds: DataFrame) -> DataFrame:
    """Usable quote rows renamed to the panel's measure names (book value dropped)."""
    return ingest_quotes(*feeds).table.select(
        "trading_date",
        "company_ticker",
        "company_name",
        "otc",
        F.col("px_last").alias("company_price"),
        F.col("px_to_book_ratio").alias("company_price_to_book"),
        F.col("cur_mkt_cap").alias("company_market_cap"),
        "country",
    )


def clean_indices(index_quotes: DataFrame) -> DataFrame:
    """Index closes with readable dates: ``trading_date, index_name, index_price, country``."""
    return ingest_index_quotes(index_quotes).table


def screened_quotes(screen: DataFrame, *feeds: DataFrame, min_share: float = 50.0) -> DataFrame:
    """Usable quotes of screened companies; the screen adds no rows (a semi-join)."""
    names = screen_companies(screen, min_share).select("company_name")
    return clean_quotes(*feeds).join(names, "company_name", "left_semi")


def build_panel(quotes: DataFrame, indices: DataFrame) -> DataFrame:
    """Attach every index close of the same ``(trading_date, country)`` to each quote.

    A null country matches a null country; a quote without an index keeps one
    row with null index columns, and two indices of one market-day give two
    rows.
    """
    idx = indices.select(
        F.col("trading_date").alias("__idx_date"),
        F.col("country").alias("__idx_country"),
        "index_name",
        "index_price",
    )
    joined = quotes.join(
        idx,
        (quotes["trading_date"] == idx["__idx_date"])
        & quotes["country"].eqNullSafe(idx["__idx_country"]),
        "left",
    )
    return joined.select(*PANEL_COLUMNS)


def build_price_panel(
    screen: DataFrame,
    index_quotes: DataFrame,
    *feeds: DataFrame,
    min_share: float = 50.0,
) -> DataFrame:
    """The panel from raw inputs: screened, cleaned quotes with their market's index."""
    return build_panel(screened_quotes(screen, *feeds, min_share=min_share), clean_indices(index_quotes))


def trading_calendar(indices: DataFrame, panel: DataFrame) -> DataFrame:
    """Distinct ``(country, trading_date)`` with an index row or a screened company row.

    Index rows count even with a null price; rows with a null country do not.
    """
    return (
        indices.select("country", "trading_date")
        .unionByName(panel.select("country", "trading_date"))
        .where(F.col("country").isNotNull() & F.col("trading_date").isNotNull())
        .distinct()
    )


def panel_countries(panel: DataFrame) -> DataFrame:
    """Markets of the panel with their distinct companies and panel rows."""
    return (
        panel.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count_distinct("company_name").alias("companies"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def quotes_without_index(panel: DataFrame) -> DataFrame:
    """Panel rows per market-day that found no index row."""
    return (
        panel.where(F.col("index_name").isNull())
        .groupBy("country", "trading_date")
        .agg(F.count(F.lit(1)).alias("missing_rows"))
    )


def unscreened_quoted_companies(quotes: DataFrame, screen: DataFrame, min_share: float = 50.0) -> DataFrame:
    """Quoted names the screen drops: ``absent``, ``unknown_share`` or ``below_50``.

    Matching is exact; a name equal only after trimming or case folding is
    absent.
    """
    share = parse_decimal_text("arms_share_2018")
    per_name = screen.groupBy("company_name").agg(
        F.max(share).alias("best_share"),
    )
    quoted = quotes.groupBy("company_name").agg(F.count(F.lit(1)).alias("quote_rows"))
    joined = quoted.join(per_name, "company_name", "left")
    reason = (
        F.when(F.col("best_share").isNull() & F.col("__listed").isNull(), F.lit("absent"))
        .when(F.col("best_share").isNull(), F.lit("unknown_share"))
        .otherwise(F.lit("below_50"))
    )
    listed = screen.select("company_name").distinct().withColumn("__listed", F.lit(1))
    return (
        joined.join(listed, "company_name", "left")
        .where(F.col("best_share").isNull() | (F.col("best_share") < min_share))
        .select("company_name", reason.alias("reason"), "quote_rows")
    )


def screen_names_without_quotes(screen: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Screen names equal to no quoted name, with the single near match if any.

    A near match is a quoted name equal after trimming white space and
    folding case; with zero or several, ``near_name`` is null.
    """
    quoted = stack_quote_feeds(*[f.select("company_name") for f in feeds]).distinct()
    names = screen.select("company_name").where(F.col("company_name").isNotNull()).distinct()
    missing = names.join(quoted, "company_name", "left_anti")

    def fold(c: str) -> Column:
        return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))

    near = quoted.select(F.col("company_name").alias("near_name"), fold("company_name").alias("__fold"))
    near_counts = near.groupBy("__fold").agg(
        F.count(F.lit(1)).alias("__n"), F.min("near_name").alias("near_name")
    )
    return (
        missing.withColumn("__fold", fold("company_name"))
        .join(near_counts, "__fold", "left")
        .select("company_name", F.when(F.col("__n") == 1, F.col("near_name")).alias("near_name"))
    )


def duplicate_quote_rows(quotes: DataFrame) -> DataFrame:
    """Ticker-days quoted more than once, with their distinct non-null prices."""
    return (
        quotes.groupBy("company_ticker", "trading_date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("px_last").alias("distinct_prices"),
        )
        .where(F.col("copies") > 1)
    )


def index_fanout_days(indices: DataFrame) -> DataFrame:
    """Market-days with two or more index rows, which multiply panel rows."""
    return (
        indices.where(F.col("country").isNotNull())
        .groupBy("country", "trading_date")
        .agg(
            F.count(F.lit(1)).alias("index_rows"),
            F.count_distinct("index_name").alias("indices"),
        )
        .where(F.col("index_rows") >= 2)
    )


def quote_feed_overlap(domestic: DataFrame, foreign: DataFrame) -> DataFrame:
    """Ticker-days delivered by both feeds and whether their price sets agree.

    Each feed is reduced to one row per ticker-day before the join, so the
    join is one-to-one whatever the repeats.
    """

    def per_day(feed: DataFrame, rows: str, prices: str) -> DataFrame:
        return ingest_quotes(feed).table.groupBy("company_ticker", "trading_date").agg(
            F.count(F.lit(1)).alias(rows),
            F.array_sort(F.collect_set("px_last")).alias(prices),
        )

    d = per_day(domestic, "domestic_rows", "__d_prices")
    f = per_day(foreign, "foreign_rows", "__f_prices")
    return d.join(f, ["company_ticker", "trading_date"]).select(
        "company_ticker",
        "trading_date",
        "domestic_rows",
        "foreign_rows",
        (F.col("__d_prices") == F.col("__f_prices")).alias("prices_agree"),
    )


def panel_daily_completeness(panel: DataFrame) -> DataFrame:
    """Per market-day: companies, companies with a price, and whether an index price exists."""
    return panel.groupBy("country", "trading_date").agg(
        F.count_distinct("company_ticker").alias("companies"),
        F.count_distinct(F.when(F.col("company_price").isNotNull(), F.col("company_ticker"))).alias(
            "priced"
        ),
        F.max(F.col("index_price").isNotNull()).alias("index_present"),
    )


def company_listing_spans(panel: DataFrame) -> DataFrame:
    """Per ticker: first and last panel day, distinct days and distinct priced days."""
    return panel.groupBy("company_ticker").agg(
        F.min("company_name").alias("company_name"),
        F.min("country").alias("country"),
        F.min("trading_date").alias("first_day"),
        F.max("trading_date").alias("last_day"),
        F.count_distinct("trading_date").alias("days"),
        F.count_distinct(F.when(F.col("company_price").isNotNull(), F.col("trading_date"))).alias(
            "priced_days"
        ),
    )


def market_closed_weekdays(indices: DataFrame) -> DataFrame:
    """Monday-to-Friday dates inside a market's index span with no index row at all.

    Each market's span is expanded to its days (bounded by the span, not by
    the data) and anti-joined with the days that have a row.
    """
    present = indices.where(F.col("country").isNotNull()).select("country", F.col("trading_date").alias("day"))
    spans = present.groupBy("country").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("country", F.explode(F.sequence("first", "last")).alias("day")).where(
        F.dayofweek("day").between(2, 6)
    )
    return days.join(present.distinct(), ["country", "day"], "left_anti")
