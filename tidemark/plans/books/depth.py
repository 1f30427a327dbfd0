"""Order book depth, liquidity and slippage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, when

from tidemark.functions.amounts import (
    RATE_SCALE,
    widen_to_decimal,
    exact_sum,
    positive_or_null,
)
from tidemark.functions.labels import BUY, SELL
from tidemark.functions.times import utc_day
from tidemark.operators.hot_keys import (
    TASK_ROWS,
    dispatch_by_group_size,
    join_aggregate,
    estimate_task_count,
)
from tidemark.operators.series import (
    SeriesSpec,
    split_into_even_chunks,
    with_running_aggregates,
)
from tidemark.plans.access.views import with_market
from tidemark.plans.books.levels import (
    IS_VALID_LEVEL,
    mask_columns_unless,
    join_snapshots,
    get_valid_rows,
    outwards,
    aggregate_price_levels,
    quoted_snapshots,
)
from tidemark.plans.valuation.pricing import with_last_known_price
from tidemark.schemas import SNAPSHOT_KEY
from tidemark.scratch import materialize

_MAX_RATE = 2**63 - 1


def depth_curve(books: DataFrame) -> DataFrame:
    """Return cumulative depth from the best rate for each market's latest book, sorted by rate."""
    latest = books.groupBy("market_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    levels = aggregate_price_levels(
        materialize(books.join(materialize(latest), SNAPSHOT_KEY, "left_semi"))
    )
    notional = col("qty").cast("double") * col("rate") / RATE_SCALE
    sums = {"place": lit(1), "cum_qty": "qty", "cum_quote": notional}
    curve = with_running_aggregates(
        *_build_depth_series(levels, ["market_id", "side"]), sums=sums
    )
    return curve.selectExpr(
        "market_id",
        "side",
        "rate",
        "snapshot_ts",
        "CAST(place AS int) AS place",
        "qty",
        "cum_qty",
        "cum_quote",
    ).orderBy("market_id", "rate", "side")


def consolidated_book(books: DataFrame, markets: DataFrame) -> DataFrame:
    """Merge every market's last snapshot of the day into one book per pair and day."""
    closing_snapshots = books.groupBy(
        "market_id", utc_day("snapshot_ts").alias("day")
    ).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    side_key = ["day", "base", "quote", "side"]
    closing_rows = materialize(join_snapshots(books, materialize(closing_snapshots)))
    levels = materialize(
        get_valid_rows(closing_rows)
        .join(markets, "market_id")
        .repartition(estimate_task_count(closing_rows), *side_key, "rate")
        .groupBy(*side_key, "rate")
        .agg(
            exact_sum("qty").alias("qty"),
            count_distinct("exchange_id").alias("exchange_count"),
        )
    )
    ranked = with_running_aggregates(
        *_build_depth_series(levels, side_key), sums={"place": lit(1)}
    )
    return ranked.selectExpr(*levels.columns, "CAST(place AS int) AS place")


def depth_near_mid(books: DataFrame, percent: int) -> DataFrame:
    """Return each quoted snapshot's ``bid_qty`` and ``ask_qty`` within ``percent`` of its mid."""
    # Compute exact bounds once per snapshot so the per-row check is a plain integer comparison.
    twice_mid = "(CAST(bid AS decimal(20, 0)) + ask)"
    bounds = quoted_snapshots(books).selectExpr(
        *SNAPSHOT_KEY,
        f"CAST(ceil({twice_mid} * {100 - percent} / 200) AS bigint) AS lowest",
        f"CAST(least(floor({twice_mid} * {100 + percent} / 200), {_MAX_RATE}) AS bigint) AS highest",
    )
    return (
        join_aggregate(books.filter(IS_VALID_LEVEL), bounds, SNAPSHOT_KEY)
        .selectExpr(*mask_columns_unless("rate BETWEEN lowest AND highest"))
        .distinct()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            exact_sum(when(col("side") == BUY, col("qty"))).alias("bid_qty"),
            exact_sum(when(col("side") == SELL, col("qty"))).alias("ask_qty"),
        )
    )


def depth_in_usd(
    books: DataFrame,
    markets: DataFrame,
    config: DataFrame,
    metrics: DataFrame,
    percent: int,
) -> DataFrame:
    """Return :func:`depth_near_mid` with USD values at the base asset's last known price."""
    depth = depth_near_mid(books, percent)
    enriched = with_market(depth, markets).join(config, "market_id", "left")
    priced = with_last_known_price(enriched, metrics, "snapshot_ts", "base_asset")
    usd_values = [
        (
            col(qty_col).cast("double")
            / positive_or_null("base_factor")
            * col("price_usd")
        ).alias(usd_col)
        for qty_col, usd_col in (("bid_qty", "bid_usd"), ("ask_qty", "ask_usd"))
    ]
    return priced.select(*depth.columns, *usd_values)


def slippage(
    books: DataFrame, config: DataFrame, lots: int, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Simulate filling a market order of ``lots`` lots against each side of each snapshot."""
    side_key = [*SNAPSHOT_KEY, "side"]

    def accumulate_with_window(df: DataFrame) -> DataFrame:
        fill_window = Window.partitionBy(*side_key).orderBy("outwards", "qty")
        qty_ahead = F.sum(widen_to_decimal("qty")).over(
            fill_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            get_valid_rows(df)
            .withColumn("outwards", outwards())
            .withColumn("ahead", qty_ahead)
        )

    def accumulate_in_chunks(df: DataFrame) -> DataFrame:
        chunked, spec = _build_depth_series(get_valid_rows(df), side_key, "qty")
        return with_running_aggregates(
            chunked, spec, sums={"ahead": widen_to_decimal("qty")}, inclusive=False
        )

    order_size = (widen_to_decimal("lot_size") * lots).alias("size")
    return (
        dispatch_by_group_size(
            books, SNAPSHOT_KEY, task_rows, accumulate_with_window, accumulate_in_chunks
        )
        .join(
            config.filter("lot_size > 0").select("market_id", order_size), "market_id"
        )
        .withColumn("taken", expr("least(qty, size - coalesce(ahead, 0))"))
        .filter("taken > 0")
        .groupBy(*side_key)
        .agg(
            F.sum("taken").alias("filled_qty"),
            expr("sum(taken) = max(size) AS complete"),
            F.abs(F.min("outwards")).alias("best_rate"),
            F.abs(F.max("outwards")).alias("worst_rate"),
            expr("sum(double(taken) * rate) / sum(double(taken)) AS avg_rate"),
        )
        .withColumn("cost_ratio", col("avg_rate") / col("best_rate"))
    )


def _build_depth_series(
    levels: DataFrame, side_key: list[str], *tie_breakers: str
) -> tuple[DataFrame, SeriesSpec]:
    """Build a best-to-worst series of each side's levels, chunked evenly despite rate skew."""
    with_sort_key = levels.withColumn("outwards", outwards())
    return split_into_even_chunks(with_sort_key, side_key, ["outwards", *tie_breakers])
