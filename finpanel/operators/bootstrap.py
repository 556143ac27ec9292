"""Bootstrap of each company's own history of paired growth and margin.

Draws are rows: company x draw, with one pool row picked per forecast year.
The pick is a hash of (seed, company, draw, year) modulo the pool size, so a
draw is reproducible for a given seed however the rows are partitioned or
retried, and no sequential random stream is needed.

Scale notes.  The pool of a company is bounded by its number of fiscal years
(the panel holds one row per year), so it is gathered into one small array per
company and each draw picks from it by position: no join per draw.  The companies
are spread over the cluster before their draws are generated, and all draws of
a company come from one task.  The summary, whose exact percentiles need every
value of a company, takes them there: draws are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.functions.numeric import pct, rnd
from finpanel.operators.assumptions import add_growth
from finpanel.operators.ratios import add_profit_lines, by_company
from finpanel.operators.valuation import HORIZON, add_flows, add_rates, add_value, end_generated_stage, faded_growth

POOL_EXCLUDED_YEARS = (2020, 2021, 2022)
N_DRAWS = 5000
SEED = 42
SMALL_POOL = 5
DRAWS_PER_BLOCK = 250
#: Spark summarises up to 128 companies in memory at once; with more in a task it would first sort all their draws.
COMPANIES_PER_TASK = 90


def bootstrap_pool(panel: DataFrame, exclude=POOL_EXCLUDED_YEARS) -> DataFrame:
    """Complete (growth, margin) pairs outside the excluded years.

    Growth is computed over all rows first, then excluded years are dropped.
    """
    df = add_growth(add_profit_lines(panel)).withColumn("margin", pct("ebitda", "sales"))
    df = df.where(~F.col("year").isin(list(exclude))
                  & F.col("growth").isNotNull() & F.col("margin").isNotNull())
    size = F.count("*").over(by_company())
    return df.select(
        "company_id", "year", F.col("growth").alias("growth_pct"),
        F.col("margin").alias("margin_pct"), size.alias("pool_size"),
        (size < SMALL_POOL).alias("small_pool"))


def pool_arrays(pool: DataFrame) -> DataFrame:
    """Each company's pool as one year-ordered array (bounded by its years of history)."""
    return pool.groupBy("company_id").agg(F.sort_array(F.collect_list(
        F.struct("year", "growth_pct", "margin_pct"))).alias("pool"))


def bootstrap_values(pool: DataFrame, inputs: DataFrame, n_draws: int = N_DRAWS,
                     seed: int = SEED, horizon: int = HORIZON,
                     partitions: int | None = None) -> DataFrame:
    """Value per share of each resampled path, per company and draw.

    Year t of a path uses its own drawn growth, faded towards terminal growth,
    and its drawn margin as is; WACC, terminal growth and reinvestment rates
    are the company's base assumptions.
    """
    c = F.col
    spark = inputs.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions")),
                              -(-inputs.count() // COMPANIES_PER_TASK))
    blocks = -(-n_draws // DRAWS_PER_BLOCK)
    years = range(1, horizon + 1)

    def growths(t: int) -> Column:
        return F.transform("pool", lambda row: faded_growth(row["growth_pct"], c("_f_tg"), t, horizon))

    df = add_rates(inputs.join(pool_arrays(pool), "company_id", "inner"),
                   c("wacc"), c("tg"), c("dep_pct"), c("capex_pct"), c("tax_rate"), horizon)
    # What a pool row means for a forecast year is worked out once per company, not once per draw.
    df = df.withColumns({
        "_size": F.size("pool").cast("long"), "_years": c("pool.year"),
        "_margins": F.transform("pool", lambda row: row["margin_pct"] / 100),
        **{f"_growths{t}": growths(t) for t in years},
    }).drop("pool")
    # Spread the companies before generating their draws.  A fixed count keeps
    # adaptive execution from merging the (tiny) pre-explode input into one
    # task that would then generate every draw; it differs from the usual
    # count, or Spark would keep the join's partitioning instead.
    df = (df.repartition(parts + 1, "company_id")
          .select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")))
    first = c("_block") * DRAWS_PER_BLOCK
    last = F.least(first + DRAWS_PER_BLOCK, F.lit(n_draws)) - 1
    df = df.select("*", F.explode(F.sequence(first, last)).alias("draw"))
    # The drawn positions, then what stands there: each step is its own projection,
    # so the hash runs once per draw and year, not once per use in the model.
    df = df.withColumns({
        f"_i{t}": F.pmod(F.xxhash64(F.lit(seed), c("company_id"), c("draw"), F.lit(t)), c("_size")).cast("int")
        for t in years})
    df = df.withColumns({name: F.get(values, c(f"_i{t}")) for t in years for name, values in (
        (f"_f_growth{t}", f"_growths{t}"), (f"_f_m{t}", "_margins"))}
        | {"sampled_years": F.array(*[F.get("_years", c(f"_i{t}")) for t in years])})
    # With rates and discount factors worked out before, picks and model are small enough to compile as one stage.
    df = add_value(add_flows(df, horizon), c("wacc"), c("tg"), horizon)
    return df.select("company_id", c("draw").cast("int").alias("draw"),
                     "sampled_years", rnd(c("_f_value_per_share"), 2).alias("value_per_share"))


def percentile_of_sorted(values: Column, q: float) -> Column:
    """The exact ``q`` percentile of a sorted array, interpolated linearly between its neighbours."""
    position = (F.size(values) - 1) * F.lit(q)
    lower = F.floor(position)
    low, high = F.get(values, lower.cast("int")), F.get(values, F.ceil(position).cast("int"))
    return F.when(low == high, low).otherwise((lower + 1 - position) * low + (position - lower) * high)


def bootstrap_summary(values: DataFrame, **more: Column) -> DataFrame:
    """Centre, population spread, percentiles, range and share of negative values.

    The values of a company are sorted once, as plain numbers, for all percentiles.
    ``more`` names further aggregates of the same draws, as making the draws again would
    cost far more than summarising them.
    """
    c, v = F.col, F.col("value_per_share")
    out = values.groupBy("company_id").agg(
        F.count("*").alias("n"), F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std"), F.sort_array(F.collect_list(v)).alias("_sorted"), F.min(v).alias("min"),
        F.max(v).alias("max"),
        (F.lit(100.0) * F.count_if(v < 0) / F.count("*")).alias("pct_negative"),
        *(aggregate.alias(name) for name, aggregate in more.items()))
    # A stage of its own, or the sort would run again for every use of its result.
    out = end_generated_stage(out).withColumns({
        name: percentile_of_sorted(c("_sorted"), q)
        for name, q in (("p5", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95))})
    return out.select("company_id", "n", "mean", c("p50").alias("median"), "std", "p5", "p25", "p50", "p75", "p95",
                      "min", "max", "pct_negative", *more)
