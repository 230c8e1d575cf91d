"""Pack UUIDs into 16 bytes to reduce shuffle size. As strings they take 36, even with Spark's default compression."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GROUP_BYTES = (4, 2, 2, 2, 6)
_UUID_BYTES = sum(_GROUP_BYTES)
_UUID_PATTERN = "-".join(f"[0-9a-f]{{{2 * size}}}" for size in _GROUP_BYTES)


def with_packed_uuids(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Losslessly pack `columns`, apply `transform`, then unpack them. `transform` must pass them through unread.

    Strings that are not lowercase UUIDs are kept in full, with a zero-byte prefix to make them longer than packed ones.
    """
    string_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    if not string_cols:
        return transform(df)
    transformed_df = transform(
        df.withColumns({name: F.expr(_pack_uuid_sql(name)) for name in string_cols})
    )
    return transformed_df.withColumns(
        {name: F.expr(_unpack_uuid_sql(name)) for name in string_cols}
    )


def _pack_uuid_sql(column: str) -> str:
    is_uuid = f"octet_length({column}) = 36 AND {column} RLIKE '^{_UUID_PATTERN}'"
    fallback = f"concat(X'{'00' * (_UUID_BYTES + 1)}', binary({column}))"
    return f"if({is_uuid}, unhex(replace({column}, '-', '')), {fallback})"


def _unpack_uuid_sql(column: str) -> str:
    starts = accumulate(_GROUP_BYTES, initial=1)
    groups = ", ".join(
        f"hex(substr({column}, {start}, {size}))"
        for start, size in zip(starts, _GROUP_BYTES)
    )
    return f"if(length({column}) = {_UUID_BYTES}, lower(concat_ws('-', {groups})), string(substr({column}, {_UUID_BYTES + 2})))"
