"""The skew-aware many-to-one join shared by all jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``left_df`` to ``right_df`` on the shared ``keys``, allowing a hot key to be split across tasks.

    There is no broadcast hint, because carriers and lanes grow with the business: Spark broadcasts
    ``right_df`` if it is small enough, and shuffles both sides otherwise. Adaptive query execution (AQE)
    splits skewed join partitions only if both inputs come directly from their own shuffles and
    nothing downstream depends on the join's partitioning. A dimension that was just grouped by the
    key, or a later ``groupBy`` on the key, would silently disable that. Adding a hash of the keys
    to the join condition gives the join its own partitioning, so it can always be split.

    With ``null_safe``, null keys match each other, as they do in ``groupBy``.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    mismatched_keys = [
        key
        for key in join_keys
        if left_df.schema[key].dataType != right_df.schema[key].dataType
    ]
    if mismatched_keys:
        raise TypeError(f"join keys differ in type: {', '.join(mismatched_keys)}")
    right_aliases = {key: f"_matched_{key}" for key in join_keys}
    conditions = [
        f"xxhash64({', '.join(join_keys)}) = xxhash64({', '.join(right_aliases.values())})"
    ]
    conditions += [
        f"{key} {'<=>' if null_safe else '='} {alias}"
        for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases),
        F.expr(" AND ".join(conditions)),
        how,
    ).drop(*right_aliases.values())
