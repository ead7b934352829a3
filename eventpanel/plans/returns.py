"""Event-study measures on the panel: daily returns, event windows and market models.

Per-series windows (one ticker or one index) hold at most one row per
trading day of the span, so they stay small however many series there are.
Date-range matches (estimation windows, event windows) are written as
equi-joins on generated day or position keys rather than inequality joins.

``by_company`` puts all that belongs to a ticker into one partition, where
windows, groups and joins need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.operators import broadcast_if_small

# Most rows of a calendar-sized table (index returns, landings, episodes) that are sent to every task.
MAX_BROADCAST_DAYS = 500_000
# The same for news spikes, of which each market has its own for every onset day and multiplier.
MAX_BROADCAST_SPIKES = 2_000_000
# Columns of the cumulative returns, with the trading days that each one spans.
CAR_SPANS = {"car_m1_p1": (-1, 1), "car_0_p5": (0, 5), "car_m10_p10": (-10, 10)}


def by_company(df: DataFrame) -> DataFrame:
    """``df`` with each ticker's rows in one partition, the same one for every table.

    The number of partitions is given, so that adaptive execution leaves them
    as they are.  Joins on a ticker and more columns then take both tables as
    they lie, which Spark does only with the setting made here; without it,
    the rows are the same, but shuffled again.
    """
    df.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "company_ticker")


def _single_price_days(df: DataFrame, keys: list[str], price: str) -> DataFrame:
    """One row per series-day with exactly one distinct non-null price.

    "Exactly one distinct value" is tested as least == greatest, a plain
    aggregate combined on the map side (a distinct count would add a shuffle).
    """
    return (
        df.where(F.col(price).isNotNull())
        .groupBy(*keys, "trading_date")
        .agg(F.min(price).alias("__least"), F.max(price).alias("price"))
        .where(F.col("__least") == F.col("price"))
        .drop("__least")
    )


def _consecutive_returns(days: DataFrame, keys: list[str], out: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("trading_date")
    prev_date = F.lag("trading_date").over(w)
    prev_price = F.lag("price").over(w)
    return (
        days.select(*keys, "trading_date", "price", prev_date.alias("prev_date"), prev_price.alias("prev_price"))
        .where(F.col("prev_date").isNotNull())
        .withColumn(
            out,
            F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1),
        )
    )


def company_price_returns(panel: DataFrame) -> DataFrame:
    """Returns with the prices used: ``company_ticker, trading_date, prev_date, prev_price, price, company_return``."""
    days = _single_price_days(panel, ["company_ticker"], "company_price")
    return _consecutive_returns(days, ["company_ticker"], "company_return")


def company_daily_returns(panel: DataFrame) -> DataFrame:
    """Simple returns of each ticker between consecutive days with one distinct price."""
    return company_price_returns(panel).select("company_ticker", "trading_date", "prev_date", "company_return")


def arms_portfolio_returns(panel: DataFrame, company_returns: DataFrame) -> DataFrame:
    """Daily return of each market's companies, weighted by market value and plain.

    A company's weight is its market value on the day its return starts from.
    Companies without one positive value on that day are left out.
    """
    value = F.col("company_market_cap")
    days = (
        panel.where(F.col("country").isNotNull())
        .groupBy("country", "company_ticker", "trading_date")
        .agg(F.min(value).alias("__least"), F.max(value).alias("weight"))
    )
    weights = days.where((F.col("__least") == F.col("weight")) & (F.col("weight") > 0)).select(
        "country", "company_ticker", F.col("trading_date").alias("prev_date"), "weight"
    )
    members = (
        days.select("country", "company_ticker", "trading_date")
        .join(company_returns.where(F.col("company_return").isNotNull()), ["company_ticker", "trading_date"])
        .join(weights, ["country", "company_ticker", "prev_date"])
    )
    return members.groupBy("country", "trading_date").agg(
        F.count("*").alias("companies"),
        (F.sum(F.col("weight") * F.col("company_return")) / F.sum("weight")).alias("portfolio_return"),
        F.avg("company_return").alias("equal_return"),
    )


def extreme_price_moves(panel: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Ticker-days whose return exceeds ``threshold`` in absolute value."""
    return company_price_returns(panel).where(F.abs("company_return") > threshold).select(
        "company_ticker", "trading_date", "prev_date", "prev_price", "price", "company_return"
    )


def index_daily_returns(indices: DataFrame) -> DataFrame:
    """Simple returns of each (index, market) between consecutive days with one distinct price."""
    days = _single_price_days(
        indices.where(F.col("country").isNotNull()), ["index_name", "country"], "index_price"
    )
    return _consecutive_returns(days, ["index_name", "country"], "index_return").select(
        "index_name", "country", "trading_date", "prev_date", "index_return"
    )


def panel_price_gaps(panel: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Consecutive panel days of a ticker lying more than ``min_gap_days`` apart."""
    days = panel.select("company_ticker", "trading_date").where(F.col("trading_date").isNotNull()).distinct()
    w = Window.partitionBy("company_ticker").orderBy("trading_date")
    return (
        days.select(
            "company_ticker",
            F.lag("trading_date").over(w).alias("gap_start"),
            F.col("trading_date").alias("gap_end"),
        )
        .where(F.col("gap_start").isNotNull())
        .withColumn("gap_days", F.datediff("gap_end", "gap_start"))
        .where(F.col("gap_days") > min_gap_days)
    )


def largest_companies_by_day(panel: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` tickers by market value per day; ties by ticker."""
    values = (
        panel.where(F.col("company_market_cap").isNotNull())
        .groupBy("trading_date", "company_ticker")
        .agg(F.max("company_market_cap").alias("company_market_cap"))
    )
    w = Window.partitionBy("trading_date").orderBy(F.col("company_market_cap").desc(), F.col("company_ticker"))
    return (
        values.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("trading_date", "rank", "company_ticker", "company_market_cap")
    )


def onset_groups(aligned: DataFrame, *keys: str) -> DataFrame:
    """Episodes by their onset days: ``onsets, landings, members``.

    Episodes with the same onset days land on the same trading day in every
    market, so what follows from those days is worked out once for all
    ``members``.  There are about as many groups as calendar days, however
    many episodes there are.  ``keys`` tell episodes apart.
    """
    landed = aligned.where(F.col("start_trading_date").isNotNull())
    onsets = F.array_join(F.array_sort(F.collect_set(F.col("start_date3").cast("string"))), ",")
    landings = F.collect_set(F.struct("country", "start_trading_date"))
    episodes = landed.groupBy(*keys).agg(onsets.alias("onsets"), landings.alias("landings"))
    return episodes.groupBy("onsets").agg(F.first("landings").alias("landings"), F.collect_list(F.struct(*keys)).alias("members"))


def group_landings(groups: DataFrame) -> DataFrame:
    """Landings of whole groups, with the columns that one episode's would have; the onset days stand for its id."""
    return groups.select(F.col("onsets").alias("conflict_episode_id"), F.lit(0).alias("zero_episode"), F.inline("landings"))


def for_each_episode(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` of groups, repeated for each of their episodes with an id."""
    members = groups.select("onsets", F.inline("members")).where(F.col("conflict_episode_id").isNotNull())
    shared = rows.drop("zero_episode").withColumnRenamed("conflict_episode_id", "onsets")
    joined = shared.join(broadcast_if_small(members, MAX_BROADCAST_DAYS), "onsets")
    return joined.select(*[c for c in members.columns if c != "onsets"], *[c for c in shared.columns if c != "onsets"])


def _surrounding_days(days: DataFrame, half_width: int, *values: str, keep: Sequence[str] = ()) -> DataFrame:
    """``days`` with the ticker's days up to ``half_width`` before and after each one as the array ``around``.

    Both have the day's number, ``pos`` and ``day_pos``; columns to ``keep`` stay with the day itself.  The arrays are far
    larger than Spark expects, so they are never broadcast.
    """
    in_order = Window.partitionBy("company_ticker").orderBy("trading_date")
    numbered = days.withColumn("pos", F.row_number().over(in_order))
    near = F.collect_list(F.struct(F.col("pos").alias("day_pos"), "trading_date", *values)).over(in_order.rowsBetween(-half_width, half_width))
    return numbered.select("company_ticker", "trading_date", "pos", *keep, near.alias("around")).hint("merge")


def _priced_days(panel: DataFrame) -> DataFrame:
    """Each ticker's distinct panel days with its price, if there is just one."""
    price, known = F.col("company_price"), F.col("company_ticker").isNotNull() & F.col("trading_date").isNotNull()
    days = panel.where(known).groupBy("company_ticker", "trading_date").agg(F.min(price).alias("__least"), F.max(price).alias("price"))
    return days.withColumn("price", F.when(F.col("__least") == F.col("price"), F.col("price"))).drop("__least")


def _days_hit(panel: DataFrame, events: DataFrame) -> DataFrame:
    """``events`` of a market's day for each ticker with a panel row there."""
    return panel.select("company_ticker", "country", "trading_date").distinct().join(events, ["country", "trading_date"])


def event_window_panel(aligned: DataFrame, panel: DataFrame, half_width: int = 10) -> DataFrame:
    """Each ticker's trading days -``half_width``..+``half_width`` around every landed episode.

    A window depends on the ticker and the day alone, so it is built once for
    each panel day and only then repeated for the episodes landing there.
    The merge join by market and day keeps the rows of an event day together
    and the episodes of a window's day side by side: what they share is
    stored once for many rows.
    """
    events = (
        aligned.where(F.col("start_trading_date").isNotNull())
        .groupBy("country", F.col("start_trading_date").alias("trading_date"))
        .agg(F.array_sort(F.collect_set(F.struct("conflict_episode_id", "zero_episode"))).alias("episodes"))
    )
    markets = panel.groupBy("company_ticker", "trading_date").agg(F.collect_set("country").alias("countries"))
    windows = _surrounding_days(_priced_days(panel).join(markets, ["company_ticker", "trading_date"]), half_width, "price", keep=["countries"])
    listed = windows.select("company_ticker", "trading_date", F.explode("countries").alias("country"), "pos", "around")
    days = listed.hint("merge").join(events, ["country", "trading_date"]).select("country", "company_ticker", "episodes", "pos", F.inline("around"))
    return days.select("*", F.inline("episodes")).select(
        "conflict_episode_id", "zero_episode", "country", "company_ticker", (F.col("day_pos") - F.col("pos")).alias("rel_day"), "trading_date", F.col("price").alias("company_price")
    )


def window_stretches(groups: DataFrame, panel: DataFrame, half_width: int = 10) -> DataFrame:
    """The event windows of ``groups`` (``onset_groups``) for each ticker, as stretches of its trading days.

    A stretch goes from the ticker's day number ``opens`` to ``closes``, at
    most ``half_width`` days either side of a landing.  Where windows of one
    group overlap, the later stretch starts after the earlier one, so a group
    has each day once.
    """
    known = F.col("company_ticker").isNotNull() & F.col("trading_date").isNotNull()
    days = by_company(panel.where(known).select("company_ticker", "trading_date", "country"))
    days = days.groupBy("company_ticker", "trading_date").agg(F.collect_set("country").alias("countries"))
    in_order = Window.partitionBy("company_ticker").orderBy("trading_date")
    around = in_order.rowsBetween(-half_width, half_width)
    windows = days.withColumn("pos", F.row_number().over(in_order)).select(
        "*",
        F.first("pos").over(around).alias("opens"),
        F.last("pos").over(around).alias("closes"),
        F.first("trading_date").over(around).alias("first_day"),
        F.last("trading_date").over(around).alias("last_day"),
        F.lead("trading_date", half_width + 1).over(in_order).alias("next_day"),
    )
    # Only now one row for each market: a day counts once in the windows.
    windows = windows.withColumn("country", F.explode("countries")).drop("countries")
    landings = group_landings(groups).select("country", F.col("start_trading_date").alias("trading_date"), F.col("conflict_episode_id").alias("onsets"))
    hit = windows.join(broadcast_if_small(landings, MAX_BROADCAST_DAYS), ["country", "trading_date"])
    own = Window.partitionBy("company_ticker", "onsets").orderBy("pos")
    overlaps = F.col("closes_before") >= F.col("opens")
    return (
        hit.withColumn("closes_before", F.lag("closes").over(own))
        .withColumn("day_after", F.lag("next_day").over(own))
        .select(
            "company_ticker",
            "onsets",
            F.when(overlaps, F.col("closes_before") + 1).otherwise(F.col("opens")).alias("opens"),
            "closes",
            F.when(overlaps, F.col("day_after")).otherwise(F.col("first_day")).alias("first_day"),
            "last_day",
        )
        .where("opens <= closes")
    )


def market_model_fit(
    events: DataFrame,
    company_returns: DataFrame,
    index_returns: DataFrame,
    first_day: int = -250,
    last_day: int = -31,
    min_obs: int = 30,
) -> DataFrame:
    """OLS intercept, slope and R squared of company on index returns before each event.

    Pairs are the distinct event-panel rows with an episode and an index.
    The estimation window (``first_day``..``last_day`` calendar days from the
    event day) moves along each series once, whatever the number of events.
    Events lie among the days of their series, so that one shuffle brings
    together all that a model takes.
    """
    series, day = ["company_ticker", "index_name", "country"], "trading_date"
    event = ["conflict_episode_id", "zero_episode"]
    pairs = events.where(F.col("conflict_episode_id").isNotNull() & F.col("index_name").isNotNull()).select(*event, *series, day)
    listed = broadcast_if_small(pairs.select(*series).distinct())
    both = (
        company_returns.select("company_ticker", day, F.col("company_return").alias("y"))
        .join(listed, "company_ticker")
        .join(broadcast_if_small(index_returns.select("index_name", "country", day, F.col("index_return").alias("x")), MAX_BROADCAST_DAYS), ["index_name", "country", day])
        .where(F.col("y").isNotNull() & F.col("x").isNotNull())
    )
    rows = by_company(pairs.unionByName(both, allowMissingColumns=True))
    rows = rows.groupBy(*event, *series, day).agg(F.max("x").alias("x"), F.max("y").alias("y"))
    span = Window.partitionBy(*series).orderBy(F.unix_date(day)).rangeBetween(first_day, last_day)
    x, y = F.col("x"), F.col("y")
    sums = {"n": F.count(x), "sx": F.sum(x), "sy": F.sum(y), "sxx": F.sum(x * x), "sxy": F.sum(x * y), "syy": F.sum(y * y)}
    ends = {"x0": F.min(x), "x1": F.max(x), "y0": F.min(y), "y1": F.max(y)}
    moved = rows.select(*event, *series, *[c.over(span).alias(k) for k, c in (sums | ends).items()])
    # An episode with several event days for one index has the observations of them all.
    merged = (
        moved.where(F.col("conflict_episode_id").isNotNull() & (F.col("n") > 0))
        .groupBy(*event, "company_ticker", "index_name")
        .agg(*[F.sum(k).alias(k) for k in sums], *[(F.min(k) if k.endswith("0") else F.max(k)).alias(k) for k in ends])
        .where((F.col("n") >= min_obs) & (F.col("x0") < F.col("x1")))
    )
    spread = lambda both, a, b: F.col(both) - F.col(a) * F.col(b) / F.col("n")
    beta = spread("sxy", "sx", "sy") / spread("sxx", "sx", "sx")
    r2 = spread("sxy", "sx", "sy") * beta / spread("syy", "sy", "sy")
    return merged.select(
        "conflict_episode_id", "zero_episode", "company_ticker", "index_name",
        F.col("n").cast("bigint").alias("n"),
        ((F.col("sy") - beta * F.col("sx")) / F.col("n")).alias("alpha"),
        beta.alias("beta"),
        F.when(F.col("y0") == F.col("y1"), F.lit(1.0)).otherwise(r2).alias("r2"),
    )


def panel_with_abnormal_returns(
    events: DataFrame,
    company_returns: DataFrame,
    index_returns: DataFrame,
    first_day: int = -250,
    last_day: int = -31,
    min_obs: int = 30,
) -> DataFrame:
    """Every event-panel row with its returns, the market model of the days before it and its abnormal return.

    The model of a ticker, index and market moves along with the days, so
    one window over their returns gives those of all rows.  Without
    ``min_obs`` days, or with equal index returns on all of them, there is
    no model; ``n`` still counts the days.
    """
    known = F.coalesce("country", F.lit("")).alias("__country")  # a null market is one of its own
    company = company_returns.select("company_ticker", "trading_date", "company_return")
    index = index_returns.select("index_name", known, "trading_date", "index_return")
    series, day = ["company_ticker", "index_name", "__country"], "trading_date"
    rows = events.withColumn("__country", F.coalesce("country", F.lit("")))
    asked = rows.where(F.col("index_name").isNotNull()).select(*series, day).distinct()
    both = asked.select(*series).distinct().join(company, "company_ticker").join(index, ["index_name", "__country", day])
    both = both.where(F.col("company_return").isNotNull() & F.col("index_return").isNotNull())
    span = Window.partitionBy(*series).orderBy(F.unix_date(day)).rangeBetween(first_day, last_day)
    y, x = F.col("company_return"), F.col("index_return")
    fitted = asked.join(both, [*series, day], "full").select(
        *series,
        day,
        F.regr_count(y, x).over(span).alias("n"),
        F.regr_intercept(y, x).over(span).alias("__alpha"),
        F.regr_slope(y, x).over(span).alias("__beta"),
        F.regr_sxx(y, x).over(span).alias("__sxx"),
    )
    usable = (F.col("n") >= min_obs) & (F.col("__sxx") > 0)
    fitted = fitted.select(*series, day, "n", F.when(usable, F.col("__alpha")).alias("alpha"), F.when(usable, F.col("__beta")).alias("beta"))
    joined = rows.join(company, ["company_ticker", day], "left").join(index, ["index_name", "__country", day], "left")
    return joined.join(fitted, [*series, day], "left").select(
        *events.columns,
        "company_return",
        "index_return",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "alpha",
        "beta",
        (y - (F.col("alpha") + F.col("beta") * x)).alias("abnormal_return"),
    )


def abnormal_returns(
    fits: DataFrame, landings: DataFrame, panel: DataFrame, company_returns: DataFrame, index_returns: DataFrame, half_width: int = 10
) -> DataFrame:
    """Company return minus the fitted market-model return on each day of the windows around ``landings``.

    A window travels as one row and is split into days at the end.
    """
    dated = company_returns.where(F.col("company_return").isNotNull()).select("company_ticker", "trading_date", "company_return")
    days = _priced_days(panel).join(dated, ["company_ticker", "trading_date"], "left")
    windows = _surrounding_days(days, half_width, "company_return")
    events = landings.select("conflict_episode_id", "zero_episode", "country", F.col("start_trading_date").alias("trading_date"))
    rows = (
        _days_hit(panel, events)
        .join(windows, ["company_ticker", "trading_date"])
        .select("conflict_episode_id", "zero_episode", "company_ticker", "country", "pos", "around")
        .join(fits, ["conflict_episode_id", "zero_episode", "company_ticker"])
        .select("conflict_episode_id", "zero_episode", "company_ticker", "index_name", "country", "alpha", "beta", "pos", F.inline("around"))
    )
    return (
        rows.where(F.col("company_return").isNotNull())
        .join(index_returns.select("index_name", "country", "trading_date", "index_return"), ["index_name", "country", "trading_date"])
        .where(F.col("index_return").isNotNull())
        .select(
            "conflict_episode_id",
            "zero_episode",
            "company_ticker",
            "index_name",
            (F.col("day_pos") - F.col("pos")).alias("rel_day"),
            "trading_date",
            (F.col("company_return") - (F.col("alpha") + F.col("beta") * F.col("index_return"))).alias("abnormal_return"),
        )
    )


def _sums_around(panel: DataFrame, company_returns: DataFrame, index_returns: DataFrame, spans: dict[str, tuple[int, int]]) -> DataFrame:
    """For each day of a ticker and each of its indices, the returns on the trading days around it.

    ``spans`` names the spans; each gives a struct of the ``days`` with both
    returns and their sums ``company`` and ``index``.  Windows move along
    the ticker's days, so no day is repeated for those around it.  Only days
    on which the ticker has a panel row in ``country`` are returned.
    """
    ticker, day = "company_ticker", "trading_date"
    known = panel.where(F.col(ticker).isNotNull() & F.col(day).isNotNull())
    indices = known.where(F.col("index_name").isNotNull()).select(ticker, "index_name").distinct()
    series = indices.join(known.where(F.col("country").isNotNull()).select(ticker, "country").distinct(), ticker)
    listed = by_company(known.select(ticker, day, "country")).groupBy(ticker, day).agg(F.collect_set("country").alias("countries"))
    rows = (
        listed.join(company_returns.select(ticker, day, F.col("company_return").alias("y")), [ticker, day], "left")
        .join(broadcast_if_small(series), ticker)
        .join(broadcast_if_small(index_returns.select("index_name", "country", day, F.col("index_return").alias("x")), MAX_BROADCAST_DAYS), ["index_name", "country", day], "left")
        .select(ticker, "index_name", "country", day, F.array_contains("countries", F.col("country")).alias("listed"), "x", "y")
    )
    in_order = Window.partitionBy(ticker, "index_name", "country").orderBy(day)
    counted = F.col("x").isNotNull() & F.col("y").isNotNull()
    sums = {"days": F.count(F.when(counted, 1)), "company": F.sum(F.when(counted, F.col("y"))), "index": F.sum(F.when(counted, F.col("x")))}
    around = [F.struct(*[c.over(in_order.rowsBetween(*span)).alias(k) for k, c in sums.items()]).alias(name) for name, span in spans.items()]
    return rows.select(ticker, "index_name", "country", day, "listed", *around).where("listed").drop("listed")


def cumulative_abnormal_returns(
    fits: DataFrame, landings: DataFrame, panel: DataFrame, company_returns: DataFrame, index_returns: DataFrame, with_model: bool = False
) -> DataFrame:
    """Sums of abnormal returns over days -1..1, 0..5 and -10..10 per company and event.

    The market model is a line, so the sum of abnormal returns follows from
    the sums of both returns, and no row for each day is needed.  Its
    ``alpha`` and ``beta`` are returned ``with_model``.
    """
    keys, model = ["conflict_episode_id", "zero_episode", "company_ticker", "index_name"], ["alpha", "beta"] if with_model else []
    events = landings.select("conflict_episode_id", "zero_episode", "country", F.col("start_trading_date").alias("trading_date"))
    sums = _sums_around(panel, company_returns, index_returns, CAR_SPANS)
    landed = sums.join(broadcast_if_small(events, MAX_BROADCAST_DAYS), ["country", "trading_date"]).where("car_m10_p10.days > 0")
    total = lambda span, k: F.sum(f"{span}.{k}")
    sum_of = lambda span: total(span, "company") - (total(span, "days") * F.first("alpha") + F.first("beta") * total(span, "index"))
    return (
        landed.select(*keys, *CAR_SPANS)
        .join(fits.select(*keys, "alpha", "beta"), keys)
        .groupBy(*keys)
        .agg(*[sum_of(span).alias(span) for span in CAR_SPANS], total("car_m10_p10", "days").alias("days"), *[F.first(c).alias(c) for c in model])
    )


def group_classes(groups: DataFrame, classes: DataFrame, keys: list[str]) -> DataFrame:
    """How many ``episodes`` of each group are in each class.

    ``classes`` has one class or several for an episode (``keys``), told by
    its other columns; an episode without any counts with nulls.
    """
    members = groups.select("onsets", F.inline("members")).where(F.col("conflict_episode_id").isNotNull())
    classed = members.join(classes, keys, "left").select(F.col("onsets").alias("conflict_episode_id"), *[c for c in classes.columns if c not in keys])
    return classed.groupBy(*classed.columns).agg(F.count("*").alias("episodes"))


def counted_statistics(rows: DataFrame, keys: list[str], value: str, *others: str) -> DataFrame:
    """``pairs``, ``mean`` and sample deviation ``sd`` of ``value`` per ``keys``, each row counting for its ``episodes``.

    ``others`` are columns without nulls, of which only the mean is returned.

    Rows that count alike are summed up first; these few sums then give the
    whole group's, without the loss of digits that plain sums of squares have.
    """
    v, n = F.col(value), F.col("n") * F.col("episodes")
    parts = rows.where(v.isNotNull()).groupBy(*keys, "episodes").agg(
        F.count(v).alias("n"), F.avg(v).alias("m"), F.var_pop(v).alias("v"), F.min(v).alias("least"), F.max(v).alias("most"), *[F.avg(c).alias(c) for c in others]
    )
    whole = Window.partitionBy(*keys)
    parts = parts.withColumn("mean", F.sum(n * F.col("m")).over(whole) / F.sum(n).over(whole))
    squares = F.sum(n * (F.col("v") + (F.col("m") - F.col("mean")) ** 2))
    equal = F.min("least") == F.max("most")
    sd = F.when(F.sum(n) > 1, F.when(equal, F.lit(0.0)).otherwise(F.sqrt(squares / (F.sum(n) - 1))))
    return parts.groupBy(*keys).agg(F.sum(n).alias("pairs"), F.first("mean").alias("mean"), sd.alias("sd"), *[(F.sum(n * F.col(c)) / F.sum(n)).alias(c) for c in others])


def car_by_news_spike(cars: DataFrame, groups: DataFrame, onsets: DataFrame, multiplier: float = 1.3) -> DataFrame:
    """Mean cumulative abnormal returns of events with and without a prior news spike.

    ``cars`` has the returns of whole ``groups``, which count for each of their episodes.
    """
    spiked_ids = (
        onsets.where(F.col("multiplier") == multiplier)
        .select("conflict_episode_id")
        .distinct()
        .withColumn("__spiked", F.lit(True))
    )
    classes = group_classes(groups, spiked_ids, ["conflict_episode_id"])
    counted = cars.join(broadcast_if_small(classes, MAX_BROADCAST_DAYS), "conflict_episode_id")
    n = F.col("episodes")
    mean = lambda c: F.sum(n * F.col(c)) / F.sum(F.when(F.col(c).isNotNull(), n))
    return (
        counted.groupBy(F.coalesce("__spiked", F.lit(False)).alias("spiked"))
        .agg(F.sum(n).alias("pairs"), mean("car_m1_p1").alias("mean_car_m1_p1"), mean("car_0_p5").alias("mean_car_0_p5"))
    )


def news_spike_vs_official_reaction(
    events: DataFrame,
    cars: DataFrame,
    groups: DataFrame,
    spikes: DataFrame,
    panel: DataFrame,
    company_returns: DataFrame,
    index_returns: DataFrame,
) -> DataFrame:
    """Per spike multiplier, abnormal returns around the first news spike against those around the official onset.

    Both sides span three days and use the market model of the official
    event.  A pair needs a spike before the event day on which the company
    traded.  ``events`` and ``cars`` (with their models) are those of whole ``groups``.
    The returns around a day are summed once for all spikes of that day.
    """
    keys = ["conflict_episode_id", "company_ticker", "index_name"]
    official = (
        by_company(events.where(F.col("index_name").isNotNull()))
        .groupBy(*keys, "country")
        .agg(F.collect_set("trading_date").alias("event_days"))
        .join(cars.where(F.col("car_m1_p1").isNotNull()).select(*keys, "car_m1_p1", "alpha", "beta"), keys)
    )
    around = (
        _sums_around(panel, company_returns, index_returns, {"near": (-1, 1)})
        .where("near.days > 0")
        .select("company_ticker", "index_name", "country", F.col("trading_date").alias("spike_date"), F.col("near.days").alias("days"), F.col("near.company").alias("company_sum"), F.col("near.index").alias("index_sum"))
    )
    spiked = spikes.where(F.col("start_trading_date").isNotNull()).select(
        "conflict_episode_id", "country", "multiplier", F.col("start_trading_date").alias("spike_date")
    )
    counted = group_classes(groups, spiked, ["conflict_episode_id"]).where(F.col("spike_date").isNotNull())
    # With several event days after the spike, its days count for each.
    times = F.size(F.filter("event_days", lambda d: d > F.col("spike_date")))
    news_car = F.col("company_sum") - (F.col("days") * F.col("alpha") + F.col("beta") * F.col("index_sum"))
    pairs = (
        official.join(broadcast_if_small(counted, MAX_BROADCAST_SPIKES), ["conflict_episode_id", "country"])
        .withColumn("times", times)
        .where(F.col("times") > 0)
        .select("company_ticker", "index_name", "country", "spike_date", "multiplier", "episodes", "times", "alpha", "beta", "car_m1_p1")
        .join(around, ["company_ticker", "index_name", "country", "spike_date"])
        .select("multiplier", "episodes", F.col("car_m1_p1").alias("official_car"), (F.col("times") * news_car).alias("news_car"))
        .withColumn("difference", F.col("news_car") - F.col("official_car"))
    )
    t_stat = F.when(F.col("sd") > 0, F.col("mean") / (F.col("sd") / F.sqrt("pairs")))
    return counted_statistics(pairs, ["multiplier"], "difference", "official_car", "news_car").select(
        "multiplier",
        "pairs",
        F.col("official_car").alias("mean_official"),
        F.col("news_car").alias("mean_news"),
        F.col("mean").alias("mean_difference"),
        F.col("sd").alias("sd_difference"),
        t_stat.alias("t_stat"),
    )


def market_event_returns(aligned: DataFrame, index_returns: DataFrame) -> DataFrame:
    """Each market index's return on the trading day an episode lands there."""
    landed = aligned.where(F.col("start_trading_date").isNotNull()).select(
        "conflict_episode_id", "zero_episode", "country", F.col("start_trading_date").alias("trading_date")
    )
    return landed.join(index_returns, ["country", "trading_date"]).select(
        "conflict_episode_id",
        "zero_episode",
        "country",
        "index_name",
        F.col("trading_date").alias("start_trading_date"),
        "index_return",
    )


def sampled_company_days(panel: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A fixed fraction of each ticker's panel rows, chosen by a seeded hash.

    Every ticker contributes ``ceil(fraction x its rows)`` rows: rows are
    ranked within the ticker by a hash of the seed and the row, so the
    sample is reproducible, stratified exactly, and each window partition
    holds one ticker's rows (bounded by its trading days).
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    cols = panel.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    w = Window.partitionBy("company_ticker").orderBy(h, *cols)
    size = F.count(F.lit(1)).over(Window.partitionBy("company_ticker"))
    return (
        panel.withColumn("__rank", F.row_number().over(w))
        .withColumn("__size", size)
        .where(F.col("__rank") <= F.ceil(F.col("__size") * F.lit(fraction)))
        .select(*cols)
    )


CAR_WINDOWS = (("m1_p1", "car_m1_p1"), ("0_p5", "car_0_p5"), ("m10_p10", "car_m10_p10"))


def car_significance(cars: DataFrame, groups: DataFrame, episodes: DataFrame) -> DataFrame:
    """Cross-sectional test of cumulative abnormal returns per window and conflict type.

    ``cars`` has the returns of whole ``groups``; each counts for every
    episode of its group, classed by the episode's type (international,
    internal, unknown), and also in ``all``.  Per window and class: ``pairs``
    with a CAR, mean, sample deviation and the t statistic
    mean / (sd / sqrt(pairs)), null below two pairs or with zero deviation.
    """
    kind = (
        F.when(F.col("__intl") == 1, F.lit("international"))
        .when(F.col("__intl") == 0, F.lit("internal"))
        .otherwise(F.lit("unknown"))
    )
    kinds = episodes.groupBy("conflict_episode_id", "zero_episode").agg(F.max("type_start_international").alias("__intl"))
    classes = group_classes(groups, kinds, ["conflict_episode_id", "zero_episode"]).withColumn("__kind", F.explode(F.array(F.lit("all"), kind)))
    counted = classes.groupBy("conflict_episode_id", "__kind").agg(F.sum("episodes").alias("episodes"))
    stacked = ", ".join(f"'{label}', {col}" for label, col in CAR_WINDOWS)
    long = cars.join(broadcast_if_small(counted, MAX_BROADCAST_DAYS), "conflict_episode_id").selectExpr("__kind AS conflict_type", "episodes", f"stack({len(CAR_WINDOWS)}, {stacked}) AS (car_window, car)")
    t_stat = F.when((F.col("pairs") >= 2) & (F.col("sd") > 0), F.col("mean") / (F.col("sd") / F.sqrt(F.col("pairs").cast("double"))))
    return counted_statistics(long, ["car_window", "conflict_type"], "car").select(
        "car_window", "conflict_type", "pairs", F.col("mean").alias("mean_car"), F.col("sd").alias("sd_car"), t_stat.alias("t_stat")
    )
