"""Change detection: find the subjects whose data changed since a result was last refreshed."""

from collections.abc import Mapping

from vitalshift.operators.reshape import union_all
from vitalshift.session import create_empty_df
from vitalshift.sources.selection import IdSet
from vitalshift.sources.store import Table


def get_changed_subjects(
    tables: Mapping[str, Table],
    old_versions: Mapping[str, str] | None,
    new_versions: Mapping[str, str],
) -> IdSet | None:
    """Return the subjects affected by commits to ``tables`` between two sets of versions.

    None means that any subject may have changed: ``old_versions`` is missing or covers different tables,
    or a table was fully overwritten. The commits serve as the change log, so no changes are lost if a job
    stops between writing a table and updating its downstream results.
    """
    if old_versions is None or old_versions.keys() != new_versions.keys():
        return None
    changed_dfs = [
        tables[name].touched_between(old_versions[name], new_versions[name])
        for name in new_versions
        if old_versions[name] != new_versions[name]
    ]
    if any(df is None for df in changed_dfs):
        return None
    return IdSet(
        union_all(
            changed_dfs
            or [create_empty_df(next(iter(tables.values())).spark, "subject_id bigint")]
        )
    )
