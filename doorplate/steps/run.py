"""Run the pipeline from landed archives to the flatfile, either by named step or end to end.

Each step records its input versions. A rerun reuses completed output while those are unchanged,
so a late-arriving archive or manifest is reflected in the flatfile on the next run.
"""

from __future__ import annotations

import logging
import time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from doorplate.errors import MissingInputError
from doorplate.plans import reports
from doorplate.plans.records import QUARANTINE
from doorplate.settings import Settings
from doorplate.sources.landed import read_landed, read_manifests, with_digests
from doorplate.sources.outputs import Output
from doorplate.sources.volumes import LEDGER, get_extraction_version, read_volumes
from doorplate.steps.extract import extract
from doorplate.steps.flatfile import get_flatfile_output, write_chunks_from_folder
from doorplate.steps.split import split, get_split_outputs
from doorplate.steps.verify import find_mismatches, require_no_mismatch, verify

log = logging.getLogger(__name__)

STEPS = ("verify", "extract", "split", "flatfile")


def run(
    spark: SparkSession, settings: Settings, *steps: str, force: bool = False
) -> None:
    """Run the named steps, or every step if given none or ``all``. Completed work is reused unless forced."""
    unknown_steps = [step for step in steps if step not in (*STEPS, "all")]
    if unknown_steps:
        raise ValueError(
            f"Unknown step {unknown_steps[0]!r}; choose from {', '.join(STEPS)} or all"
        )
    pipeline_run = _PipelineRun(spark, settings, force)
    for step in STEPS if not steps or "all" in steps else steps:
        start_time = time.perf_counter()
        getattr(pipeline_run, step)()
        log.info("Step %s took %.1f s", step, time.perf_counter() - start_time)


class _PipelineRun:
    """A single pipeline run whose steps share the landed files' checksums and verification results."""

    def __init__(self, spark: SparkSession, settings: Settings, force: bool):
        self._spark = spark
        self._settings = settings
        self._force = force
        self._verdicts: DataFrame | None = None
        self._has_extracted = False

    @cached_property
    def _landed(self) -> DataFrame:
        return with_digests(
            read_landed(self._spark, self._settings.folder("downloads"))
        )

    def verify(self) -> None:
        output = Output(
            self._spark, self._settings.target(self._spark, "verified", self._force)
        )
        manifests = read_manifests(self._spark, self._settings.folder("downloads"))
        self._verdicts = verify(self._landed, manifests, output, self._force)
        if self._settings.strict:
            require_no_mismatch(self._verdicts)

    def extract(self) -> None:
        """Extract the archives, always verifying them first, even when this step is run alone."""
        folder = self._settings.target(self._spark, "extracted", self._force)
        if self._verdicts is None:
            self.verify()
        extract(
            self._landed,
            folder,
            self._force,
            self._settings.strict,
            find_mismatches(self._verdicts),
        )
        self._has_extracted = True

    def split(self) -> None:
        spark, settings = self._spark, self._settings
        tables_dir = settings.target(spark, "tables", self._force)
        extracted_dir = settings.folder("extracted")
        outputs = get_split_outputs(
            spark, tables_dir, settings.table_format, settings.table_folder
        )
        lines = read_volumes(spark, extracted_dir)
        source_version = self._sound_extraction()
        split(
            lines,
            outputs,
            self._force,
            settings.strict,
            source_version,
            settings.buckets,
        )

    def flatfile(self) -> None:
        spark, settings = self._spark, self._settings
        target = get_flatfile_output(
            spark, settings.target(spark, "flatfile", self._force), settings.chunk_files
        )
        source_version = (
            Output(spark, f"{settings.folder('tables')}/{QUARANTINE}", read_only=True)
            .notes()
            .get("source")
        )
        if source_version and self._sound_extraction() not in (None, source_version):
            raise MissingInputError(
                "The extracted archives have changed since the split; run that step again"
            )
        write_chunks_from_folder(
            settings.folder("tables"),
            target,
            settings.chunks,
            settings.options,
            self._force,
        )
        log.info(
            "Variant statistics: %s",
            reports.compute_variant_statistics(target.read()).first().asDict(),
        )

    def _sound_extraction(self) -> str | None:
        """Return the extraction version. Raise if an extracted archive has since failed checksum verification."""
        extracted_dir = self._settings.folder("extracted")
        version = get_extraction_version(self._spark, extracted_dir)
        verification_output = Output(
            self._spark, self._settings.folder("verified"), read_only=True
        )
        if version and not self._has_extracted and verification_output.exists():
            ledger = Output(self._spark, f"{extracted_dir}/{LEDGER}", read_only=True)
            require_no_mismatch(
                verification_output.read().join(ledger.read(), "file_name", "left_semi")
            )
        return version
