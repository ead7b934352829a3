"""Declared schemas of the raw study tables.

Tables are read with these schemas rather than inferred ones, so a drifted
input fails at the scan instead of changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

CONFLICT_YEARS = T.StructType(
    [
        T.StructField("conflict_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("side_a", T.StringType()),
        T.StructField("side_b", T.StringType()),
        T.StructField("incompatibility", T.IntegerType()),
        T.StructField("territory_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("intensity_level", T.IntegerType()),
        T.StructField("type_of_conflict", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("start_prec", T.IntegerType()),
        T.StructField("start_date2", T.DateType()),
        T.StructField("start_prec2", T.IntegerType()),
        T.StructField("ep_end", T.IntegerType()),
        T.StructField("ep_end_date", T.DateType()),
        T.StructField("gwno_loc", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)

COMPANY_SCREEN = T.StructType(
    [
        T.StructField("rank_2018", T.StringType()),
        T.StructField("rank_2017", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("country_hq", T.StringType()),
        T.StructField("arms_sales_2018", T.DoubleType()),
        T.StructField("arms_sales_2017", T.DoubleType()),
        T.StructField("arms_share_2018", T.StringType()),
        T.StructField("total_sales_2018", T.DoubleType()),
    ]
)

# Both quote feeds carry these columns, each in its own physical order.
QUOTES = T.StructType(
    [
        T.StructField("Dates", T.StringType()),
        T.StructField("PX_LAST", T.DoubleType()),
        T.StructField("BOOK_VAL_PER_SH", T.DoubleType()),
        T.StructField("PX_TO_BOOK_RATIO", T.DoubleType()),
        T.StructField("CUR_MKT_CAP", T.DoubleType()),
        T.StructField("company_ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("otc", T.IntegerType()),
    ]
)

INDEX_QUOTES = T.StructType(
    [
        T.StructField("Dates", T.StringType()),
        T.StructField("PX_LAST", T.DoubleType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Multipliers of the coverage spike rules and their column suffixes.
COVERAGE_MULTIPLIERS = (("1_3", 1.3), ("1_5", 1.5), ("1_8", 1.8), ("2_0", 2.0))


def _coverage_fields() -> list[T.StructField]:
    fields = [
        T.StructField("date", T.DateType()),
        T.StructField("conflict_episode_id", T.StringType()),
        T.StructField("conflict_id", T.LongType()),
        T.StructField("start_date3", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("media_coverage", T.LongType()),
        T.StructField("mean_before", T.DoubleType()),
        T.StructField("sd_before", T.DoubleType()),
    ]
    fields += [T.StructField(f"rule_before{s}", T.DoubleType()) for s, _ in COVERAGE_MULTIPLIERS]
    fields += [T.StructField(f"unofficial_before{s}", T.IntegerType()) for s, _ in COVERAGE_MULTIPLIERS]
    fields += [
        T.StructField("mean_after", T.DoubleType()),
        T.StructField("sd_after", T.DoubleType()),
    ]
    fields += [T.StructField(f"rule_after{s}", T.DoubleType()) for s, _ in COVERAGE_MULTIPLIERS]
    fields += [T.StructField(f"news_dummy{s}", T.IntegerType()) for s, _ in COVERAGE_MULTIPLIERS]
    return fields


NEWS_COVERAGE = T.StructType(_coverage_fields())

NEWS_ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("conflict_id", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("outlet", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("word_count", T.LongType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "conflict_years": CONFLICT_YEARS,
    "company_screen": COMPANY_SCREEN,
    "quotes_domestic": QUOTES,
    "quotes_foreign": QUOTES,
    "index_quotes": INDEX_QUOTES,
    "news_coverage": NEWS_COVERAGE,
    "news_articles": NEWS_ARTICLES,
}

# Output column orders of the four study tables.
EPISODE_COLUMNS = [
    "conflict_id",
    "conflict_episode_id",
    "zero_episode",
    "official_start",
    "start_date3",
    "start_prec3",
    "high_intensity_start",
    "type_start_international",
    "location",
    "side_a",
    "side_b",
    "territory_name",
    "region",
    "version",
]

PANEL_COLUMNS = [
    "trading_date",
    "company_ticker",
    "company_name",
    "otc",
    "company_price",
    "company_price_to_book",
    "company_market_cap",
    "index_name",
    "index_price",
    "country",
]

ALIGNED_COLUMNS = [
    "conflict_id",
    "conflict_episode_id",
    "zero_episode",
    "official_start",
    "start_date3",
    "start_prec3",
    "start_trading_date",
    "difference_dates",
    "high_intensity_start",
    "type_start_international",
    "location",
    "side_a",
    "side_b",
    "territory_name",
    "region",
    "version",
    "country",
]
