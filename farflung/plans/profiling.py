"""Jobs that profile the loaded tables before clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    xxhash64,
)

from farflung.frames import with_bounded_fan_in
from farflung.functions.columns import is_finite_sql
from farflung.operators.counting import count_rows, fraction_of_group
from farflung.operators.kmeans import DEFAULT_SEED
from farflung.operators.sampling import in_sample
from farflung.operators.statistics import compute_moments, with_feature_names
from farflung.plans.attacks import with_attack_category
from farflung.plans.presets import CONN_RAW, FACT_RAW
from farflung.sources.layouts import CONNECTIONS
from farflung.sources.tables import Tables, read_table

# A HyperLogLog sketch with 2**15 registers has a relative standard error of 0.6%.
_SKETCH_BITS = 15


def label_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count and rank the labels of both loaded tables to show class imbalance."""
    facts, connections = (
        count_rows(read_table(spark, tables, name), "label").select(
            lit(name).alias("source_table"), col("label").cast("string"), "n_rows"
        )
        for name in ("trans_facts", "net_connections")
    )
    sort_keys = desc("n_rows"), asc_nulls_last("label")
    rank = row_number().over(Window.partitionBy("source_table").orderBy(*sort_keys))
    window_columns = {"share": fraction_of_group("source_table"), "count_rank": rank}
    return facts.union(connections).withColumns(window_columns)


def attack_category_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate connections by attack category, using ``unlisted`` for labels not in the lookup."""
    connections = read_table(spark, tables, "net_connections")
    return (
        with_attack_category(
            count_rows(connections, "label"), read_table(spark, tables, "attack_types")
        )
        .groupBy("category")
        .agg(
            F.sum("n_rows").alias("n_rows"), count_distinct("attack").alias("n_labels")
        )
        .withColumn("share", col("n_rows") / connections.agg(count("*")).scalar())
    )


def conn_column_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute summary statistics for each numeric connection column over the valid rows.

    ``n_bad`` counts the column's null, NaN and infinite values, any of which invalidates a row.
    """
    connections = read_table(spark, tables, "net_connections")
    invalid_counts = (
        connections.filter(~CONN_RAW.is_usable(connections).eqNullSafe(True))
        .select(posexplode(CONN_RAW.numbers()).alias("position", "value"))
        .groupBy("position")
        .agg((count("*") - count_if(expr(is_finite_sql("value")))).alias("n_bad"))
    )
    statistics = compute_moments(CONN_RAW.usable(connections), CONN_RAW.numbers())
    return (
        with_feature_names(statistics, CONNECTIONS.numeric)
        .join(invalid_counts, "position", "left")
        .fillna(0, ["n_bad"])
        .select("feature", "n_bad", *statistics.drop("position").columns)
    )


def fact_suggested_k(spark: SparkSession, tables: Tables) -> DataFrame:
    """Suggest a cluster count of ``sqrt(n_rows / 2)`` per week and overall (null ``wk_id``)."""
    weekly_counts = count_rows(
        FACT_RAW.usable(read_table(spark, tables, "trans_facts")), "wk_id"
    )
    totals = weekly_counts.rollup("wk_id").agg(F.sum("n_rows").alias("n_rows"))
    return totals.withColumn("k", F.round(sqrt(col("n_rows") / 2)).cast("int"))


def conn_row_sample(
    spark: SparkSession,
    tables: Tables,
    *,
    probability: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible random sample of the loaded connections for inspection."""
    connections = read_table(spark, tables, "net_connections")
    return connections.filter(in_sample("conn_id", probability, seed))


def conn_approx_distinct_vectors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the number of distinct feature vectors per label.

    Low cardinality relative to the row count indicates a flood attack. The distinct count is also
    an upper bound on the useful number of clusters.
    """
    sketch = hll_sketch_agg(xxhash64(*CONNECTIONS.numeric), _SKETCH_BITS)
    n_distinct = least(hll_sketch_estimate(sketch), count("*"))
    return (
        CONN_RAW.usable(read_table(spark, tables, "net_connections"))
        .transform(with_bounded_fan_in)
        .groupBy("label")
        .agg(count("*").alias("n_rows"), n_distinct.alias("n_distinct"))
    )
