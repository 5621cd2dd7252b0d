"""Reports on customs declarations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.parsing import parse_month, parse_whole_number
from weirhouse.operators.ranking import top_rows_per_key
from weirhouse.sources.tables import inline_table
from weirhouse.trade.records import trade_value

# District names keyed by region ID.
DISTRICTS = {
    10000: "Восточный",
    11000: "Южный",
    14000: "Северный",
    26000: "Западный",
    56000: "Центральный",
}

_MONEY_TYPE = "decimal(28,2)"


def country_profile(lines: DataFrame) -> DataFrame:
    """Count records per raw `country` value, ordered by descending count."""
    return (
        lines.groupBy("country")
        .agg(F.count("*").alias("total_rows"))
        .orderBy(F.desc("total_rows"), F.asc_nulls_last("country"))
    )


def with_districts(lines: DataFrame) -> DataFrame:
    """Left join the district lookup on the parsed `region`, adding `region_id` and `name`."""
    districts_df = inline_table(
        lines.sparkSession, DISTRICTS.items(), "region_id bigint, name string"
    )
    join_condition = parse_whole_number(F.col("region")) == F.col("region_id")
    return lines.join(F.broadcast(districts_df), join_condition, "left")


def monthly_balance(lines: DataFrame) -> DataFrame:
    """Compute imports, exports, trade balance and prior-year balance by country and month."""
    imports, exports = (
        F.zeroifnull(
            F.sum(F.when(F.col("direction") == direction, F.col("value")))
        ).cast(_MONEY_TYPE)
        for direction in ("IM", "EX")
    )
    # After aggregation, each country's window partition has only one row per calendar month.
    month_window = Window.partitionBy("country").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    return (
        _sum_values_by(lines, F.col("month"))
        .withColumn("month_start", parse_month(F.col("month")))
        .filter(F.col("month_start").isNotNull() & F.col("direction").isin("IM", "EX"))
        .groupBy("country", "month_start")
        .agg(imports.alias("imports"), exports.alias("exports"))
        .withColumn("balance", (F.col("exports") - F.col("imports")).cast(_MONEY_TYPE))
        .withColumn(
            "balance_year_before",
            F.max("balance").over(month_window.rangeBetween(-12, -12)),
        )
    )


def top_commodities(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the top four-digit commodity headings by value per country and direction, with shares."""
    market_keys = ["country", "direction"]
    heading_totals_df = (
        _sum_values_by(lines, F.substring("code", 1, 4).alias("heading"))
        .dropna()
        .groupBy(*market_keys, "heading")
        .agg(F.sum("value").cast(_MONEY_TYPE).alias("total_value"))
    )
    market_totals_df = heading_totals_df.groupBy(market_keys).agg(
        F.sum("total_value").cast("double").alias("market_value")
    )
    value_share = F.try_divide(F.col("total_value").cast("double"), "market_value")
    return (
        top_rows_per_key(
            heading_totals_df,
            market_keys,
            [F.desc("total_value"), F.asc("heading")],
            count,
        )
        .join(market_totals_df, market_keys)
        .select(
            *market_keys,
            "position",
            "heading",
            "total_value",
            value_share.alias("value_share"),
        )
    )


def _sum_values_by(lines: DataFrame, group_column: Column) -> DataFrame:
    """Sum valid trade values by country, direction and `group_column`.

    Country and direction are normalized after aggregation rather than on every input record, so
    the result can contain multiple rows for the same normalized key.
    """
    return (
        lines.groupBy(
            "country", F.col("direction_eng").alias("direction"), group_column
        )
        .agg(F.sum(trade_value()).alias("value"))
        .filter(F.col("value").isNotNull())
        .withColumns({name: F.upper(F.trim(name)) for name in ("country", "direction")})
    )
