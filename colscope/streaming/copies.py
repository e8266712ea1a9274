"""Deduplication of rows that a stream delivers more than once."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, regardless of how late duplicates arrive. The state holds every key seen.

    Spark shuffles all streaming rows with the same key to one task without partial aggregation. Each Arrow
    batch is therefore deduplicated before the shuffle, so that a hot key cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
