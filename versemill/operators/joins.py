"""A many-to-one join that uses salting to handle key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 2_000
# At either cap, a (key, salt) pair gets at most 0.01% of the rows; neither cap affects the result.
_MAX_HOT_KEYS = _MAX_SALTS = 10_000


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
    hint: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per join key, using an ``inner`` or ``left`` join.

    Rows are first counted per key. Each hot key, including null, is then salted by a hash of the ``row_id``
    columns, with the number of salts proportional to its row count. Only the lookup rows of hot keys are replicated.
    Adaptive query execution cannot split this skewed join itself, because the lookup side comes directly from an
    aggregate. ``hint`` sets the join strategy.
    """

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(hint) if hint else df

    key_hash = F.xxhash64(*join_keys).alias("_key")
    hot_key_counts = (
        rows.groupBy(key_hash)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > rows_per_salt)
    )
    hot_keys = hot_key_counts.orderBy(F.desc("_rows")).limit(_MAX_HOT_KEYS).toArrow()
    if len(hot_keys) == 0:
        return rows.join(apply_hint(lookup_df), list(join_keys), how)

    hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(hot_keys))
    num_salts = F.least(
        F.ceil(F.coalesce("_rows", F.lit(1)) / rows_per_salt), F.lit(_MAX_SALTS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys_df, "_key", "left")
            .select(*df.columns, salt.alias("_salt"))
        )

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*row_id), num_salts))
    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(
        apply_hint(replicated_lookup), [*join_keys, "_salt"], how
    ).drop("_salt")
