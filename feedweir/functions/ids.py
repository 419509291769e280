"""Deterministic surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Dash positions in a UUID. Two dashes are followed by the version and variant digits.
_UUID_SEPARATORS = {9: "-", 14: "-3", 19: "-8", 24: "-"}


def surrogate_id(table_name: str) -> Column:
    """Generate a name-based UUID for a message's row in ``table_name``.

    A random ID would change on a task or batch retry and leave dangling foreign keys. This one
    depends only on the table and the message's topic, partition and offset, so identical payloads
    still get distinct IDs and a child table can compute its parents' IDs without a join.
    """
    name_sql = f"concat_ws('/', '{table_name}', topic, string(msg_partition), string(msg_offset))"
    uuid_sql = f"binary(md5({name_sql}))"
    for position, sep in _UUID_SEPARATORS.items():
        uuid_sql = f"overlay({uuid_sql} PLACING binary('{sep}') FROM {position} FOR {len(sep) - 1})"
    return expr(f"string({uuid_sql})")
