"""The texts of captured pages, kept so that no file of captures is parsed twice.

Each parse adds a version, whose notes are the ledger: the reader that was used, and per run the
files that it covered. A file is known by its *source*, a hash of its name, size and time. The
ledger has eight bytes per file and run, far less than Spark's own list of those files.
"""

import logging
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions import markup
from homeledger.operators.pages import extract_page_texts
from homeledger.operators.runs import collect_calendar_entries, in_runs
from homeledger.sources.files import Location
from homeledger.sources.tables import literal_table
from homeledger.sources.versioned import Version, VersionLog

log = logging.getLogger(__name__)

# Maps each run ID to the IDs of the source files containing its captures.
SourceFilesByRun = dict[int, set[int]]


def get_source_files_by_run(captures: DataFrame) -> SourceFilesByRun:
    """Return the source file IDs for each run in ``captures``. Only ``run_id`` is scanned."""
    files = captures.select("run_id", _source_file_id(captures).alias("source"))
    files_by_run = files.groupBy("run_id").agg(F.collect_set("source"))
    return {
        run_id: set(sources)
        for run_id, sources in collect_calendar_entries(files_by_run)
    }


class PageTextCache(VersionLog):
    """Cache of the text extracted from the index and detail pages in each source file."""

    def parse(
        self, captures: DataFrame, requested: SourceFilesByRun, force: bool = False
    ) -> None:
        """Parse the ``requested`` files that are new, changed or cached by another reader version.

        Other files are not opened unless ``force`` is set. The new version records the number of
        pages parsed and how many of them had a list too large to fit in a row.
        """
        pending = requested if force else self._find(requested)[1]
        if not pending and self.current():
            return
        files = set().union(*pending.values())
        previous = self.current()
        manifest = {
            str(run_id): sorted(requested[run_id] & files) for run_id in pending
        }
        pages = captures.withColumn("source", _source_file_id(captures)).filter(
            in_runs(list(pending))
        )
        if any(requested[run_id] - files for run_id in pending):
            pages = pages.filter(_in_sources(files))
        version_number = F.lit(previous.number + 1 if previous else 1)
        version = self._add(
            extract_page_texts(pages, "source").withColumn("version", version_number),
            {"reader": markup.READER_VERSION, "sources": manifest},
            n_pages=F.count("*"),
            n_oversized=F.count("oversized"),
        )
        if num_oversized := version.notes["n_oversized"]:
            log.warning(
                "%d pages in %s have oversized lists", num_oversized, version.folder
            )

    def read(
        self, files: SourceFilesByRun | None = None, page_type: str = "detail"
    ) -> DataFrame:
        """Read cached ``index`` or ``detail`` page texts for ``files``, or for all parsed files."""
        schema = self.required_current().schema
        folders = []
        stale_filters = []
        for version, run_id, sources in self._find(
            self._all() if files is None else files
        )[0]:
            folder = f"{version.folder}/part={run_id}-{page_type}"
            if Location(self.spark, folder).exists():
                folders.append(folder)
            if len(sources) < len(version.notes["sources"][str(run_id)]):
                in_partition = F.expr(
                    f"version = {version.number} AND run_id = {run_id}"
                )
                stale_filters.append(in_partition & ~_in_sources(sources))
        if not folders:
            return literal_table(self.spark, [], schema)
        texts = self.spark.read.schema(schema).parquet(*folders)
        return texts.filter(~reduce(or_, stale_filters)) if stale_filters else texts

    def _find(
        self, files: SourceFilesByRun
    ) -> tuple[list[tuple[Version, int, set[int]]], SourceFilesByRun]:
        """Split ``files`` into cache hits, as (version, run ID, source IDs), and misses by run."""
        hits, misses = [], {
            run_id: set(sources) for run_id, sources in files.items() if sources
        }
        for version in self.history():
            if not misses or version.notes["reader"] != markup.READER_VERSION:
                break
            for run_id in misses.keys() & map(int, version.notes["sources"]):
                if cached := misses[run_id].intersection(
                    version.notes["sources"][str(run_id)]
                ):
                    hits.append((version, run_id, cached))
                    misses[run_id] -= cached
            misses = {run_id: sources for run_id, sources in misses.items() if sources}
        return hits, misses

    def _all(self) -> SourceFilesByRun:
        parsed = defaultdict(set)
        for version in self.history():
            for run_id, sources in version.notes["sources"].items():
                parsed[int(run_id)].update(sources)
        return parsed

    def _write(self, df: DataFrame, folder: str) -> None:
        partition_key = F.expr("run_id || if(currency IS NULL, '-index', '-detail')")
        df.withColumn("part", partition_key).write.partitionBy("part").parquet(folder)


def _source_file_id(captures: DataFrame) -> Column:
    """Return the ID of each row's source file. Filtering on it lets Spark prune other files."""
    if captures.isLocal():
        return F.lit(0).cast("bigint")
    metadata = captures.metadataColumn("_metadata")
    return F.xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )


def _in_sources(sources: set[int]) -> Column:
    return F.expr(f"source IN ({', '.join(f'{source}L' for source in sources)})")
