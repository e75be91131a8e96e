"""Returns and rankings from NAV history.

A portfolio has one row per date, so per-portfolio windows are bounded by the number of dates. A date or a
year has a row for every portfolio, so those partitions are never sorted in full in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping,
    last,
    lit,
    max_by,
    min_by,
    month,
    row_number,
    struct,
    trunc,
    when,
    year,
)

from markbook.functions.calendar import month_start
from markbook.functions.money import TOTAL, percent_change
from markbook.operators.nav import DEFAULT_SHARES
from markbook.schemas import PORTFOLIO_KEY


def get_month_end_nav(nav: DataFrame) -> DataFrame:
    """Return `last_date` and `closing_nav` per portfolio and calendar month."""
    return nav.groupBy(*PORTFOLIO_KEY, month_start("as_of")).agg(
        F.max("as_of").alias("last_date"),
        max_by("nav_per_share", "as_of").alias("closing_nav"),
    )


def compute_monthly_returns(nav: DataFrame) -> DataFrame:
    """Return month-end NAVs with monthly and year-to-date returns, which are null if the base month is missing."""
    prior_months_window = (
        Window.partitionBy(*PORTFOLIO_KEY)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    month_end = struct("month_start", "closing_nav")
    baselines = {
        "month_return_pct": (month_end, add_months("month_start", -1)),
        "ytd_return_pct": (
            when(month("month_start") == 12, month_end),
            add_months(trunc("month_start", "year"), -1),
        ),
    }
    return_cols = {}
    for name, (candidate, base_month) in baselines.items():
        latest_candidate = last(candidate, ignorenulls=True).over(prior_months_window)
        base_nav = when(
            latest_candidate["month_start"] == base_month,
            latest_candidate["closing_nav"],
        )
        return_cols[name] = percent_change(col("closing_nav"), base_nav)
    return get_month_end_nav(nav).withColumns(return_cols)


def rank_yearly_returns(nav: DataFrame) -> DataFrame:
    """Compute each portfolio's return per calendar year, with its rank and quartile among that year's peers.

    Returns have only two decimal places, so ranks are derived from cumulative counts per distinct return.
    """
    returns = (
        nav.groupBy(*PORTFOLIO_KEY, year("as_of").alias("nav_year"))
        .agg(
            count("*").alias("nav_days"),
            min_by("nav_per_share", "as_of").alias("first_nav"),
            max_by("nav_per_share", "as_of").alias("last_nav"),
        )
        .filter("nav_days > 1 and first_nav > 0")
        .withColumn("return_pct", percent_change(col("last_nav"), col("first_nav")))
    )
    year_window = Window.partitionBy("nav_year")
    cumulative_count = F.sum("count").over(year_window.orderBy(desc("return_pct")))
    ranks = (
        returns.groupBy("nav_year", "return_pct")
        .count()
        .withColumns(
            {
                "year_rank": cumulative_count - col("count") + 1,
                "peer_count": F.sum("count").over(year_window),
            }
        )
    )
    return returns.join(ranks, ["nav_year", "return_pct"]).selectExpr(
        *PORTFOLIO_KEY,
        "nav_year",
        "return_pct",
        "year_rank",
        "peer_count",
        "cast(1 + 4 * (year_rank - 1) div peer_count as int) as quartile",
    )


def find_top_movers(nav: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each date's top gainers and losers by percent change. Spark applies the limit before the shuffle."""
    rank_window = Window.partitionBy("as_of", "side").orderBy(
        F.abs("daily_change_pct").desc(), *PORTFOLIO_KEY
    )
    return (
        nav.filter("daily_change_pct != 0")
        .withColumn("side", expr("if(daily_change_pct > 0, 'gain', 'loss')"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "as_of", "side", "place", *PORTFOLIO_KEY, "daily_change_pct", "daily_change"
        )
    )


def aggregate_assets_by_city(
    nav: DataFrame, shares: DataFrame, investors: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Aggregate month-end assets by investor city and portfolio `cumulative` flag, with subtotals and totals."""
    assets = col("closing_nav") * coalesce("share_count", lit(DEFAULT_SHARES))
    investor_assets = (
        get_month_end_nav(nav)
        .join(shares, PORTFOLIO_KEY, "left")
        .join(portfolios, "portfolio_id", "left")
        .groupBy("month_start", "investor_id", "cumulative")
        .agg(count("*").alias("portfolio_count"), F.sum(assets).alias("total_assets"))
        .join(investors, "investor_id", "left")
    )
    grouping_sets = [
        ["month_start", "city", "cumulative"],
        ["month_start", "city"],
        ["month_start"],
    ]
    grain = when(grouping("city") == 1, "total").when(
        grouping("cumulative") == 1, "city"
    )
    return (
        investor_assets.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.otherwise("detail").alias("grain"),
            F.sum("portfolio_count").alias("portfolio_count"),
            F.sum("total_assets").cast(TOTAL).alias("total_assets"),
        )
        .select(
            "month_start",
            "grain",
            "city",
            "cumulative",
            "portfolio_count",
            "total_assets",
        )
    )
