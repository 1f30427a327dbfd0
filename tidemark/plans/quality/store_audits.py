"""Data quality audits for the stored tables, which do not enforce constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, max_by, struct

from tidemark.functions.amounts import RATE_SCALE
from tidemark.functions.times import utc_day
from tidemark.operators.series import with_lag_lead
from tidemark.plans.candles.bars import candle_series
from tidemark.plans.ingest.routing import get_active_markets
from tidemark.schemas import BOOKS
from tidemark.scratch import materialize


def integrity_audit(
    exchanges: DataFrame,
    markets: DataFrame,
    config: DataFrame,
    books: DataFrame,
    candles: DataFrame,
) -> DataFrame:
    """Report referential integrity violations by ``problem``, with the id and affected row count."""
    tables = {"markets": markets, "config": config, "books": books, "candles": candles}
    counts_by_table = [
        df.groupBy("market_id").agg(count("*").alias(name))
        for name, df in tables.items()
    ]
    row_counts = reduce(
        lambda left, right: left.join(right, "market_id", "full"), counts_by_table
    )
    # Each expression gives the affected row count for a market id, or null if the check passes.
    checks = {
        "config_without_market": "if(markets IS NULL, config, NULL)",
        "books_without_market": "if(markets IS NULL, books, NULL)",
        "candles_without_market": "if(markets IS NULL, candles, NULL)",
        "market_without_config": "if(config IS NULL, markets, NULL)",
        "market_without_data": "if(books IS NULL AND candles IS NULL, markets, NULL)",
    }
    market_violations = (
        row_counts.selectExpr(
            "market_id", *(f"{expr} AS {name}" for name, expr in checks.items())
        )
        .unpivot("market_id", list(checks), "problem", "row_count")
        .filter("row_count IS NOT NULL")
        .selectExpr("problem", "market_id AS ref_id", "row_count")
    )
    orphaned_markets = (
        markets.groupBy("exchange_id")
        .count()
        .join(exchanges, "exchange_id", "left_anti")
        .selectExpr("'markets_without_exchange'", "exchange_id", "count")
    )
    shadowed_markets = markets.join(
        get_active_markets(markets), "market_id", "left_anti"
    ).selectExpr("'shadowed_market'", "market_id", "1L")
    return market_violations.union(orphaned_markets).union(shadowed_markets)


def candle_audit(candles: DataFrame) -> DataFrame:
    """Return one row per candle and failed check, including gaps and overlaps with the previous one."""
    # The average rate must lie between 99% of the low and 101% of the high. Cross-multiplying
    # keeps the comparison exact, and no product needs more than 38 digits.
    scaled_quote_volume = f"CAST(quote_volume AS decimal(19, 0)) * {100 * RATE_SCALE}BD"
    low_notional, high_notional = (
        f"CAST({rate} AS decimal(19, 0)) * base_volume" for rate in ("low", "high")
    )
    row_checks = {
        "range": "least(open, close) < low OR greatest(open, close) > high",
        "volume": "least(base_volume, quote_volume) < 0 OR (base_volume = 0) != (quote_volume = 0)",
        "interval": "time_close <= time_open",
        "average": f"""base_volume > 0 AND quote_volume > 0
            AND (floor({scaled_quote_volume} / 99) < {low_notional} OR ceil({scaled_quote_volume} / 101) > {high_notional})""",
    }
    flagged = candles.select(
        "market_id",
        "time_open",
        "time_close",
        *(F.expr(condition).alias(name) for name, condition in row_checks.items()),
    )
    with_previous = with_lag_lead(
        flagged, candle_series(), previous={"due": "time_close"}
    )
    return (
        with_previous.selectExpr(
            "*", "time_open < due AS overlap", "time_open > due AS gap"
        )
        .unpivot(
            ["market_id", "time_open"],
            [*row_checks, "overlap", "gap"],
            "problem",
            "found",
        )
        .filter("found")
        .drop("found")
    )


def book_rule_audit(books: DataFrame, config: DataFrame) -> DataFrame:
    """Count duplicate, non-positive, off-step and off-lot order book rows per market and day."""
    increment_checks = {
        "off_step": ("rate", "rate_step"),
        "off_lot": ("qty", "lot_size"),
    }
    violation_counts = [
        F.expr(
            f"sum(if({increment} > 0, int({amount} % {increment} != 0), NULL)) AS {name}"
        )
        for name, (amount, increment) in increment_checks.items()
    ]
    return (
        books.groupBy(*BOOKS.columns)
        .agg(count("*").alias("copies"))
        .join(config, "market_id", "left")
        .groupBy("market_id", utc_day("snapshot_ts").alias("day"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("sum(copies - 1) AS repeats"),
            F.expr("count_if(rate <= 0 OR qty <= 0) AS not_positive"),
            *violation_counts,
        )
    )


def factor_conflicts(
    markets: DataFrame, config: DataFrame, candles: DataFrame
) -> DataFrame:
    """List conflicting conversion factors per symbol, flagging the one most exchanges report."""
    reported_factors = (
        markets.join(config, "market_id")
        .join(candles.groupBy("market_id").count(), "market_id", "left")
        .selectExpr(
            "exchange_id",
            "coalesce(count, 0) AS candles",
            """inline(array_distinct(array(struct(base AS symbol, base_factor AS factor),
                                           struct(quote AS symbol, quote_factor AS factor))))""",
        )
    )
    factors = materialize(
        reported_factors.groupBy("symbol", "factor").agg(
            count_distinct("exchange_id").alias("exchange_count"),
            count("*").alias("market_count"),
            F.sum("candles").alias("candle_count"),
        )
    )
    rank_key = struct("exchange_count", "market_count", "factor")
    conflicts = (
        factors.groupBy("symbol")
        .agg(count("*").alias("factors"), max_by("factor", rank_key).alias("majority"))
        .filter("factors > 1")
    )
    return factors.join(conflicts, "symbol").selectExpr(
        *factors.columns, "factor = majority AS is_majority"
    )
