"""Starting a streaming query the same way for every stream."""

from __future__ import annotations


def start(writer, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None):
    """Start ``writer`` with its checkpoint. With ``available_now`` the query
    processes everything that has landed, in as many micro-batches as its
    source options allow, and returns when done; otherwise it keeps running
    (every ``processing_time``, e.g. '1 minute', if given) and the query
    handle is returned."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
