"""Empirical Bayes priors for a hierarchy of hosts, paths and documents.

A host's mean quality varies around the corpus mean, a path's around its host's, and a document's
around its path's. The three variance components are estimated from the corpus by nested ANOVA and
determine the amount of shrinkage: a site with few documents stays close to its parent's prior, and
if there is no between-site variance, every site does.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, var_pop

from tastemesh.llm.common.joins import materialize_and_cleanup
from tastemesh.plans.skew import join_stored

# Keeps the weights finite when all documents of each path have the same evidence.
MIN_DOCUMENT_VARIANCE = 1e-6


def with_priors(scored_df: DataFrame) -> DataFrame:
    """Add ``host_quality``, ``path_quality`` and ``prior`` to a materialized DataFrame with
    non-null ``host``, ``path`` and ``evidence`` columns.

    The first two are posterior means. ``prior`` is the path's leave-one-out posterior mean, so a
    row's own evidence is not counted twice.
    """
    path_stats_df = materialize_and_cleanup(
        scored_df.groupBy("host", "path").agg(
            count("*").cast("double").alias("n"),
            F.sum("evidence").alias("total"),
            (var_pop("evidence") * count("*")).alias("scatter"),
        )
    )
    components = VarianceComponents.estimate(path_stats_df)
    posteriors_df = materialize_and_cleanup(components.posteriors(path_stats_df))
    leave_one_out_stats = col("n") - 1, col("total") - col("evidence")
    return (
        join_stored(scored_df, posteriors_df, ["host", "path"])
        .withColumn("path_quality", components.path_mean(col("n"), col("total")))
        .withColumn("prior", components.path_mean(*leave_one_out_stats))
        .select(*scored_df.columns, "host_quality", "path_quality", "prior")
    )


@dataclass(frozen=True)
class VarianceComponents:
    """The corpus mean and the variance contributed by each level of the hierarchy."""

    mean: float = 0.5
    host_variance: float = 0.0
    path_variance: float = 0.0
    document_variance: float = 1.0

    @classmethod
    def estimate(cls, path_stats_df: DataFrame) -> Self:
        """Estimate the components by the method of moments for an unbalanced nested ANOVA."""
        host_stats_df = path_stats_df.groupBy("host").agg(
            count("*").alias("n_paths"),
            *(F.sum(name).alias(name) for name in ("n", "total", "scatter")),
            expr("sum(n * n) AS path_sizes"),
            expr("sum(total * total / n) AS path_squares"),
        )
        sums = host_stats_df.agg(
            count("*").alias("n_hosts"),
            *(F.sum(name).alias(name) for name in host_stats_df.drop("host").columns),
            expr("sum(n * n) AS host_sizes"),
            expr("sum(total * total / n) AS host_squares"),
            expr("sum(path_sizes / n) AS nested_sizes"),
        ).first()
        if not sums.n_hosts:
            return cls()
        mean = sums.total / sums.n
        document_variance = max(
            _estimate_variance(sums.scatter, sums.n - sums.n_paths),
            MIN_DOCUMENT_VARIANCE,
        )
        path_variance = _estimate_variance(
            sums.path_squares
            - sums.host_squares
            - (sums.n_paths - sums.n_hosts) * document_variance,
            sums.n - sums.nested_sizes,
        )
        host_variance = _estimate_variance(
            sums.host_squares
            - sums.total * mean
            - (sums.n_hosts - 1) * document_variance
            - (sums.nested_sizes - sums.path_sizes / sums.n) * path_variance,
            sums.n - sums.host_sizes / sums.n,
        )
        return cls(mean, host_variance, path_variance, document_variance)

    def posteriors(self, path_stats_df: DataFrame) -> DataFrame:
        """Return each path's host posterior mean and its prediction from the host's other paths."""
        precision = 1 / (self.path_variance + self.document_variance / col("n"))
        weighted_residual = precision * (col("total") / col("n") - self.mean)
        host_aggs = F.sum(precision).alias("precision"), F.sum(weighted_residual).alias(
            "pull"
        )
        host_stats_df = materialize_and_cleanup(
            path_stats_df.groupBy("host").agg(*host_aggs)
        )
        host_mean = self.mean + self._host_uncertainty(col("precision")) * col("pull")
        leave_one_out_variance = self._host_uncertainty(col("precision") - precision)
        return join_stored(path_stats_df, host_stats_df, ["host"]).select(
            "host",
            "path",
            "n",
            "total",
            host_mean.alias("host_quality"),
            (
                self.mean + leave_one_out_variance * (col("pull") - weighted_residual)
            ).alias("predicted"),
            (leave_one_out_variance + self.path_variance).alias("predicted_variance"),
        )

    def path_mean(self, n: Column, total: Column) -> Column:
        """Return a path's posterior mean given ``n`` documents whose evidence sums to ``total``."""
        predicted = col("predicted")
        variance = col("predicted_variance")
        gain = variance / (self.document_variance + n * variance)
        return predicted + gain * (total - n * predicted)

    def _host_uncertainty(self, precision: Column) -> Column:
        return self.host_variance / (1 + self.host_variance * precision)


def _estimate_variance(sum_of_squares: float, degrees_of_freedom: float) -> float:
    """Return a variance estimate, or 0 if it is negative or has too few degrees of freedom."""
    return (
        max(sum_of_squares, 0.0) / degrees_of_freedom
        if degrees_of_freedom > 0.5
        else 0.0
    )
