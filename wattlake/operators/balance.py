"""Main meters against sub-meters: signed daily terms and residuals.

A main meter's daily use enters its balance with sign +1 and each sub-meter's
daily sum with -1; the residual per site, balance and day is their exact sum.
A missing term counts as zero (a union, never an inner join), so a day without
a main-meter reading shows minus its sub-meters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.functions.parsing import plain_decimal_text

BALANCE_KEY = ["site", "balance", "day"]
ENERGY = "energy"
WATER = "water"


def signed_terms(sums: DataFrame, meter_use: DataFrame, catalog: DataFrame) -> DataFrame:
    """One term per daily row of a sensor whose kind has a balance."""
    daily = union_terms(
        sums.select("site", "sensor", "day", "value"),
        meter_use.select("site", "sensor", "day", "value"),
    )
    with_sign = cat.with_kind(daily, catalog, ["balance", "sign"]).where(
        F.col("balance").isNotNull()
    )
    amount = (F.col("sign").cast("decimal(38,2)") * F.col("value")).cast("decimal(38,2)")
    return with_sign.select("site", "balance", "day", "sensor", amount.alias("amount"))


def union_terms(*terms: DataFrame) -> DataFrame:
    """UNION ALL of daily or term tables, as several publishers sharing one topic.

    Never an inner join: a day missing from one side keeps the other's terms.
    """
    out = terms[0]
    for t in terms[1:]:
        out = out.unionByName(t)
    return out


def balance_residuals(terms: DataFrame) -> DataFrame:
    """Exact residual and term count per site, balance and day."""
    return terms.groupBy(*BALANCE_KEY).agg(
        F.sum("amount").cast("decimal(38,2)").alias("residual"),
        F.count(F.lit(1)).alias("terms"),
    )


def balance_breakdown(terms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Main-meter use, sub-meter total and count, and residual side by side."""
    signed = cat.with_kind(terms, catalog, ["sign"])
    main = F.col("sign") > 0
    sub = F.col("sign") < 0
    return (
        signed.groupBy(*BALANCE_KEY)
        .agg(
            F.sum(F.when(main, F.col("amount"))).alias("main_use"),
            F.sum(F.when(sub, F.col("amount"))).alias("_sub_sum"),
            F.count_if(sub).alias("sub_meters"),
        )
        .select(
            *BALANCE_KEY,
            F.col("main_use").cast("decimal(38,2)").alias("main_use"),
            (-F.coalesce(F.col("_sub_sum"), F.lit(0))).cast("decimal(38,2)").alias("sub_total"),
            F.col("sub_meters").cast("long").alias("sub_meters"),
            (F.coalesce(F.col("main_use"), F.lit(0)) + F.coalesce(F.col("_sub_sum"), F.lit(0)))
            .cast("decimal(38,2)")
            .alias("residual"),
        )
    )


def one_balance(residuals: DataFrame, balance: str) -> DataFrame:
    return residuals.where(F.col("balance") == balance).select("site", "day", "residual")


def term_topics(catalog: DataFrame) -> DataFrame:
    """Per balance, its term topic: the main meter's kind plus ``Rest``."""
    return cat.main_meter_per_balance(catalog).select(
        "balance", F.concat(F.col("kind"), F.lit("Rest")).alias("topic")
    )


def term_records(terms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Terms in wire form: topic, key (site), ``<day> 00:00|<amount>``, sensor."""
    value = F.concat(
        F.date_format(F.col("day"), "yyyy-MM-dd"),
        F.lit(" 00:00|"),
        plain_decimal_text(F.col("amount")),
    )
    return terms.join(term_topics(catalog), "balance").select(
        "topic", F.col("site").alias("key"), value.alias("value"), "sensor"
    )
