"""Merge a change feed into a table, and profile the table before and after."""

from functools import partial

from pyspark.sql import DataFrame

from colscope.functions.columns import cols
from colscope.operators.changes import ChangeFeed
from colscope.operators.profile import brief_profile
from colscope.plans.parallel import for_each_table
from colscope.sources.store import publish_all


def merge_changes(
    target_df: DataFrame, changes_df: DataFrame, feed: ChangeFeed, output_dir: str
) -> DataFrame:
    """Write the ``merged`` and ``rejected_changes`` tables, and return the profile before and after the merge.

    Rows of ``target_df`` with the same key are assumed to be exact duplicates. The result is the brief profile
    of the feed's columns, with ``stage`` set to before or after.
    """
    merged_df = feed.apply(target_df.dropDuplicates([feed.key]), changes_df)
    published_tables = publish_all(
        output_dir, merged=merged_df, rejected_changes=feed.rejected(changes_df)
    )
    snapshots = {
        "before": target_df.select(*cols([feed.key, *feed.values])).distinct(),
        "after": published_tables["merged"],
    }
    return for_each_table(
        snapshots, partial(brief_profile, columns=feed.values), label="stage"
    )
