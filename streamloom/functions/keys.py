"""Message identity and generated keys.

A message is identified by its topic, partition and offset. Every key a job
generates is derived from that identity and a role name, so the same message
always yields the same keys: a replayed micro-batch rewrites identical rows,
and filters on keys can still be pushed down (unlike ``uuid()``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def msg_id(topic: str = "topic", partition: str = "partition", offset: str = "offset") -> Column:
    """``'topic:partition:offset'`` text identifying one message."""
    return F.concat_ws(":", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))


def surrogate_key(role: str, identity: Column | str = "msg_id") -> Column:
    """A 36-character key in UUID layout (8-4-4-4-12 hex) for ``role`` of one message.

    Different roles of the same message get different keys; the same role and
    message always get the same key.
    """
    ident = F.col(identity) if isinstance(identity, str) else identity
    h = F.md5(F.concat_ws(":", F.lit(role), ident))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def key_fallback(key: Column | str, role: str, identity: Column | str = "msg_id") -> Column:
    """The message key as text, or a generated key when it is NULL. An empty key stays ''."""
    k = F.col(key) if isinstance(key, str) else key
    return F.coalesce(k.cast("string"), surrogate_key(role, identity))


def row_identity(messages: DataFrame, namespace: str | None = None) -> DataFrame:
    """Add ``msg_id``, the identity every row derived from a message shares.

    ``namespace`` prefixes it, for topics that were recreated and reuse offsets.
    """
    ident = msg_id()
    if namespace:
        ident = F.concat_ws("/", F.lit(namespace), ident)
    return messages.withColumn("msg_id", ident)
