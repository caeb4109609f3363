"""Jobs that maintain the identity map."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadloom.operators.identity import extend_map, diff_identity_maps, stitch
from leadloom.sources.tables import TableSet, publish

IDENTITY_MAP_TABLE = "identity_map"


def build_identity_map(links: DataFrame, path: str) -> DataFrame:
    """Resolve identities from all the given links, overwrite the stored map and return it."""
    return publish(stitch(links), path, IDENTITY_MAP_TABLE)


def update_identity_map(new_links: DataFrame, path: str) -> DataFrame:
    """Merge new links into the stored map and return the diff for each existing person.

    The update is incremental and idempotent: earlier links aren't needed, and replaying links has no effect.
    """
    tables = TableSet(new_links.sparkSession, path)
    previous_map = tables.read(IDENTITY_MAP_TABLE)
    updated_map = tables.commit(
        {IDENTITY_MAP_TABLE: extend_map(previous_map, new_links)}
    ).read(IDENTITY_MAP_TABLE)
    return diff_identity_maps(previous_map, updated_map)
