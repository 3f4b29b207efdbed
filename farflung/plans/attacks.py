"""Map network connection labels to attack names and categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

NORMAL = "normal"


def attack_name() -> Column:
    """Strip one trailing dot from ``label``, preserving case and whitespace."""
    return regexp_replace("label", r"\.\z", "").alias("attack")


def with_attack_category(label_counts: DataFrame, attack_types: DataFrame) -> DataFrame:
    """Add ``attack`` and its ``category`` to rows that are already aggregated by ``label``.

    The category comes from the lookup table, or is ``normal``, ``unlisted`` or ``unlabelled``.
    """
    lookup_df = attack_types.select("attack", "category")
    category = (
        when(col("attack").isNull(), "unlabelled")
        .when(col("attack") == NORMAL, NORMAL)
        .otherwise(coalesce("category", lit("unlisted")))
    )
    attacks_df = label_counts.select("*", attack_name())
    return attacks_df.join(lookup_df, "attack", "left").withColumn("category", category)
