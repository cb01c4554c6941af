"""Atomic output replacement using immutable revisions.

An output is a folder of numbered revisions, each produced by one Spark write. The current revision
is the latest one with a `_SUCCESS` marker. Readers therefore switch to new data atomically and
never see partial writes from an interrupted run.

A revision that is part of a release (see `releases`) stays staged until its manifest references it.

Nothing is deleted here. `list_superseded_revisions` lists what a retention policy may remove.
"""

import json

from pyspark.sql import SparkSession

from bizhours import folders

_REVISION_GLOB = "revision-" + "[0-9]" * 6
_AWAITS = "_AWAITS"


def get_next_revision_path(spark: SparkSession, output: str) -> str:
    """Return the path to write the next revision to."""
    revision_numbers = (
        int(name.split("-")[1])
        for name in folders.glob_paths(spark, output, _REVISION_GLOB)
    )
    return f"{output}/revision-{max(revision_numbers, default=0) + 1:06d}"


def get_staged_revision_path(spark: SparkSession, output: str, manifest: str) -> str:
    """Return the next revision path, marking it as staged until `manifest` references it."""
    path = get_next_revision_path(spark, output)
    folders.put_text(spark, f"{path}/{_AWAITS}", manifest)
    return path


def confirm(spark: SparkSession, path: str) -> None:
    """Commit a staged revision permanently, regardless of later changes to its manifest."""
    folders.put_text(spark, f"{path}/{_AWAITS}", "")


def current(spark: SparkSession, output: str) -> str:
    """Return the path of the latest completed revision, skipping any that are still staged."""
    for marker in reversed(
        folders.glob_paths(spark, output, f"{_REVISION_GLOB}/_SUCCESS")
    ):
        path = f"{output}/{marker.removesuffix('/_SUCCESS')}"
        manifest = folders.read_text(spark, f"{path}/{_AWAITS}")
        if not manifest:
            return path
        if json.dumps(folders.qualify_path(spark, path)) in (
            folders.read_text(spark, manifest) or ""
        ):
            return path
    raise FileNotFoundError(f"nothing has been published in {output}")


def get_current_revisions(
    spark: SparkSession, parent: str, names: str = "*"
) -> dict[str, str]:
    """Map each output in `parent` matching the glob `names` to its latest completed revision."""
    markers = folders.glob_paths(spark, parent, f"{names}/{_REVISION_GLOB}/_SUCCESS")
    sorted_marker_parts = (marker.split("/") for marker in markers)
    return {
        name: f"{parent}/{name}/{revision}" for name, revision, _ in sorted_marker_parts
    }


def list_superseded_revisions(spark: SparkSession, output: str) -> list[str]:
    """Return the paths of all revisions older than the current one, including incomplete ones."""
    current_path = current(spark, output)
    paths = (
        f"{output}/{name}" for name in folders.glob_paths(spark, output, _REVISION_GLOB)
    )
    return [path for path in paths if path < current_path]
