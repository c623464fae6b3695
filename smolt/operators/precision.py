"""How far annual catch rates can be trusted, given how much their daily or station rates differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smolt.operators import rates as R


def monthly_spread(
    effort: DataFrame, counts: DataFrame, domain: DataFrame, cats: Sequence[str], levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Number, mean and sample variance of the values that each monthly mean averages, as (keys, categories, n, mean, variance).

    Arguments are those of ``nested_means``, whose means these are. Values without catch are 0 and only counted; what
    they add to the variance follows from their number. The variance is null for n = 1 and NaN if a value is infinite.
    """
    cats, month = list(cats), list(levels[-1])
    values, children = R.sparse_means(effort, counts, cats, levels[:-1])
    rate = F.col("_sparse_mean")
    caught = values.join(children, list(levels[-2])).filter(~F.isnan(rate)).groupBy(*month, *cats).agg(
        F.count(rate).alias("_k"), F.avg(rate).alias("_mean"), F.var_pop(rate).alias("_var"),
        F.count_if(F.col("_always") == 0).alias("_extra"))
    grid = children.groupBy(*month).agg(F.count_if(F.col("_always") > 0).alias("_always")).crossJoin(
        F.broadcast(domain.select(*cats)))
    known = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("_k", "_mean", "_var", "_extra")]
    found = grid.join(caught, month + cats, "left").select(*month, *cats, "_always", *known)
    found = found.withColumn("n", F.col("_always") + F.col("_extra")).filter(F.col("n") > 0)
    k, n = F.col("_k"), F.col("n")
    squares = k * F.col("_var") + k * (n - k) / n * F.col("_mean") * F.col("_mean")
    return found.select(*month, *cats, "n", (F.col("_mean") * k / n).alias("mean"), F.when(n > 1, squares / (n - 1)).alias("variance"))


def annual_precision(spread: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Annual rates per ``keys`` with their standard errors, from the months of ``monthly_spread``.

    A month with a single value takes the mean variance of the year's other months. Without any such month, or with an
    infinite rate, there is no standard error.
    """
    single = F.col("n") == 1
    of_year = spread.groupBy(*keys).agg(
        F.avg("mean").alias("AvgCPUE"), F.count("*").alias("months"), F.count_if(single).alias("single_months"),
        F.coalesce(F.sum(F.col("variance") / F.col("n")), F.lit(0.0)).alias("_known"), F.avg("variance").alias("_typical"))
    error = F.sqrt(F.col("_known") + F.col("single_months") * F.col("_typical")) / F.col("months")
    finite = F.col("AvgCPUE") < float("inf")
    return of_year.select(*keys, "AvgCPUE", F.when(finite, error).alias("StandardError"), "months", "single_months")
