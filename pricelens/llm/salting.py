"""Joins for skewed data, where one key (such as a large duplicate group) may dominate a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import temp_column_name
from pricelens.operators.joins import MAX_SALTS, fits_broadcast
from pricelens.operators.sizing import get_shuffle_partitions


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner, left or semi join to a lookup table with one row per key, salting the hot keys.

    Adaptive query execution does not split skewed keys when one side of a join is an aggregate.
    Instead, a frequent-items sketch selects up to ``MAX_SALTS`` keys, including every key with
    more than one salt's share of the rows. Their rows are salted by ``spread_by``, and their
    lookup rows are replicated once per salt. The result does not depend on which keys are
    selected. Hot keys are identified by hash, so long values, structs and nulls are supported.
    ``df`` is scanned twice, so it should be materialized.
    """
    n_salts = min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    key_hash = F.xxhash64(key)
    hot_keys = (
        df.select(key_hash.alias("hash"))
        .freqItems(["hash"], support=1 / n_salts)
        .first()[0]
    )
    key_salts = F.when(key_hash.isin(hot_keys), n_salts).otherwise(1)
    salt_col = temp_column_name()
    salted = df.withColumn(salt_col, F.pmod(F.hash(spread_by), key_salts))
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), key_salts - 1))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a materialized lookup if its file size allows; otherwise use a salted join."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, key, spread_by, how)
