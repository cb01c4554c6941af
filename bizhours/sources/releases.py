"""Atomic publishing of multiple reports through a single manifest at a fixed path.

The manifest is JSON, so readers do not need to depend on this library:

    {"release": "2024-11-10",
     "reports": {"open_late": {"folder": "...", "files": ["...", "..."], "rows": 825}, ...}}

It is replaced atomically after all reports are written. Files from earlier releases are retained.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bizhours import folders
from bizhours.execution import run_concurrently
from bizhours.sources import csv_reports, revisions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """The release manifest at `path`. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def current(self) -> dict | None:
        """Return the parsed manifest, or None before the first release."""
        text = folders.read_text(self.spark, self.path)
        return json.loads(text) if text else None

    def read(self, report_name: str, schema: str) -> DataFrame:
        """Read the files listed in the manifest for a report."""
        files = self.current()["reports"][report_name]["files"]
        return csv_reports.read_files(self.spark, files, schema)

    def publish(
        self,
        release: str,
        reports: Mapping[str, tuple[DataFrame, str]],
        single_file: bool = False,
    ) -> None:
        """Stage each report as a revision of its output folder, then commit them all atomically.

        Reports not included in this release keep their existing manifest entries.
        """
        manifest_path = folders.qualify_path(self.spark, self.path)

        def stage_report(name: str) -> dict:
            df, output = reports[name]
            folder = revisions.get_staged_revision_path(
                self.spark, folders.qualify_path(self.spark, output), manifest_path
            )
            observation = Observation()
            df = df.repartition(1) if single_file else df
            csv_reports.write_files(
                df.observe(observation, F.expr("count(*) AS rows")),
                folder,
                0 if single_file else csv_reports.ROWS_PER_FILE,
            )
            files = [
                f"{folder}/{file}"
                for file in folders.glob_paths(self.spark, folder, "*.csv")
            ]
            return {"folder": folder, "files": files, "rows": observation.get["rows"]}

        entries = dict(
            zip(reports, run_concurrently(self.spark, stage_report, reports))
        )
        previous_manifest = self.current() or {"reports": {}}
        new_manifest = {
            "release": release,
            "reports": previous_manifest["reports"] | entries,
        }
        folders.put_text(self.spark, self.path, json.dumps(new_manifest, indent=2))
        for entry in entries.values():
            revisions.confirm(self.spark, entry["folder"])
            log.info("published %s rows in %s", entry["rows"], entry["folder"])
