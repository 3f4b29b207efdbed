"""Jobs that output feature vectors for the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farflung.functions.columns import matrix, value_on_first_row
from farflung.operators.categories import (
    Encoding,
    index_categories,
    count_values,
    one_hot,
)
from farflung.operators.kmeans import DEFAULT_SEED
from farflung.operators.sampling import project, generate_projection_matrix
from farflung.plans.presets import (
    CONN_ENCODED,
    CONN_FULL,
    CONN_FULL_ZSCORES,
    CONN_RAW,
    CONN_ZSCORES,
    FACT_SCALED,
)
from farflung.sources.layouts import CONNECTIONS
from farflung.sources.sinks import write_table
from farflung.sources.tables import Tables, read_table
from farflung.workspace import new_job_path


def fact_scaled_vectors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each usable transaction's seven ``features``, raw and ``scaled`` to unit variance."""
    df = read_table(spark, tables, "trans_facts")
    return FACT_SCALED.usable(df).select(
        "fact_id",
        "label",
        FACT_SCALED.numbers().alias("features"),
        FACT_SCALED.fit(df).vector().alias("scaled"),
    )


def conn_zscore_vectors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Standardise each usable connection's 38 numeric features to zero mean and unit variance."""
    df = read_table(spark, tables, "net_connections")
    zscores = CONN_ZSCORES.fit(df).vector()
    return CONN_ZSCORES.usable(df).select("conn_id", "label", zscores.alias("zscores"))


def conn_category_indexes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Index the protocols, services and flags, both by frequency and in byte order."""
    return index_categories(
        read_table(spark, tables, "net_connections"), CONNECTIONS.categorical
    )


def conn_one_hot_drop_last(spark: SparkSession, tables: Tables) -> DataFrame:
    """One-hot encode each categorical column in frequency order, dropping the rarest category.

    A null value produces a null vector for that column only.
    """
    df = read_table(spark, tables, "net_connections")
    counts = count_values(df, CONNECTIONS.categorical, Encoding.DROP_LAST)
    vectors = (
        one_hot(name, list(values)).alias(f"{name}_vec")
        for name, values in counts.items()
    )
    return df.select("conn_id", *vectors)


def conn_one_hot_full(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each usable connection's unscaled feature vector, with categories one-hot encoded."""
    df = read_table(spark, tables, "net_connections")
    features = CONN_FULL.fit(df).vector()
    return CONN_FULL.usable(df).select("conn_id", "label", features.alias("features"))


def conn_feature_table(
    spark: SparkSession, tables: Tables, *, folder: str | None = None
) -> DataFrame:
    """Materialise the encoded and scaled connection features for reuse across fits.

    Writes the sparse vectors to ``folder``/features and returns that table. Category vocabularies
    and standard deviations are saved to ``folder``/space for ``FeatureSpace.load``.
    """
    folder = folder or new_job_path(spark, "conn-features")
    df = read_table(spark, tables, "net_connections")
    space = CONN_ENCODED.fit(df)
    space.save(spark, f"{folder}/space")
    features_df = space.with_sparse_vector(CONN_ENCODED.usable(df)).select(
        "conn_id", "label", lit(space.width).alias("n_features"), "positions", "entries"
    )
    return write_table(features_df, f"{folder}/features")


def conn_feed_features(spark: SparkSession, tables: Tables) -> DataFrame:
    """Encode and standardise feed connections using the historical vocabularies and statistics.

    ``n_unseen`` counts a connection's categories that do not occur in the historical table.
    """
    space = CONN_FULL_ZSCORES.fit(read_table(spark, tables, "net_connections"))
    feed_df = CONN_FULL_ZSCORES.usable(read_table(spark, tables, "conn_feed"))
    return (
        feed_df.filter(lit(space.n_rows > 0))
        .select("conn_id", *CONNECTIONS.features)
        .distinct()
        .select(
            "conn_id",
            space.count_unseen().alias("n_unseen"),
            space.vector().alias("features"),
        )
    )


def conn_random_projection(
    spark: SparkSession, tables: Tables, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly project each usable connection into three dimensions for plotting.

    The projection ``matrix`` is included on the row with the lowest ``conn_id``.
    """
    df = CONN_RAW.usable(read_table(spark, tables, "net_connections"))
    projection_matrix = generate_projection_matrix(len(CONNECTIONS.numeric), 3, seed)
    return df.select(
        "conn_id",
        "label",
        *project(CONNECTIONS.numeric, projection_matrix, "xyz"),
        value_on_first_row(df, "conn_id", matrix(projection_matrix)).alias("matrix"),
    )
