"""Read landing CSV files as numbered lines, accounting for every file and isolating per-file failures."""

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.batch_ids import parse_folder_batch_id, parse_batch_id
from tillroll.operators.landing import (
    ACCEPTED,
    NOT_OPENED,
    PREFLIGHT_LINE_NUMBERS,
    UNREADABLE,
    Landing,
    identify_batches,
    path_rejection_reason,
    run_preflight,
)
from tillroll.operators.lookups import as_lookup
from tillroll.operators.ranking import number_sorted_rows
from tillroll.schema import LANDING_FILES, LANDING_LINES
from tillroll.session import run_concurrently
from tillroll.sources.scratch import create_small_df
from tillroll.sources.storage import Storage, is_hidden

log = logging.getLogger(__name__)

T = TypeVar("T")

# Matches the scheme and authority of a URI, which identify its file system.
_URI_PREFIX_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

_MAX_CONCURRENT_FILES = 32


def read_landing(
    spark: SparkSession,
    paths: Iterable[str],
    landing_zone: str,
    batch_id: str | None = None,
    is_due: Callable[[str], bool] = lambda batch: True,
) -> Landing:
    """Return the files at or under the absolute ``paths``, their preflight verdicts and the accepted files' lines.

    ``batch_id`` is the default for files whose path does not identify exactly one batch. Each file is validated
    independently on its first two lines, and is marked ``unreadable`` if it cannot be read in full. Files with paths
    that are unsafe or outside ``landing_zone`` are rejected without being opened. Files of a batch that is not due
    are marked ``not_opened``, and a folder named after such a batch is reported as one entry without being listed,
    so years of completed batches add almost no cost.
    """
    default_batch = None if batch_id is None else parse_batch_id(batch_id)
    storage = Storage(spark, landing_zone)
    zone_path = _strip_uri_prefix(storage.qualified(landing_zone))

    def may_be_due(batch: str | None) -> bool:
        return batch is None or is_due(batch)

    file_paths = {
        file
        for path in paths
        for file in _list_files(storage, path, zone_path, may_be_due)
    }
    files_df = create_small_df(spark, enumerate(sorted(file_paths)), LANDING_FILES)
    safe_files = (
        identify_batches(files_df)
        .filter(F.isnull(path_rejection_reason(F.col("file_path"), zone_path)))
        .collect()
    )
    due_paths = {
        file.file_id: file.file_path
        for file in safe_files
        if may_be_due(file.batch_id or default_batch)
    }

    reader = _LandingFileReader(
        spark, {file_id: storage.qualified(path) for file_id, path in due_paths.items()}
    )
    heads = reader.each(due_paths, lambda df: df.head(len(PREFLIGHT_LINE_NUMBERS)))
    head_lines = [
        (file_id, line_no, row.value)
        for file_id, head in heads.items()
        for line_no, row in enumerate(head, 1)
    ]
    preflight_df = run_preflight(
        Landing(
            files_df,
            create_small_df(spark, head_lines, LANDING_LINES),
            zone_path,
            default_batch,
        )
    )
    verdicts = preflight_df.collect()
    accepted_ids = {file.file_id for file in verdicts if file.verdict == ACCEPTED}
    lines_df = reader.numbered_lines(accepted_ids)
    line_counts = reader.each(heads.keys() - accepted_ids, lambda df: df.count())

    line_counts.update(lines_df.groupBy("file_id").count().collect())
    verdict_overrides = {
        file.file_id: NOT_OPENED for file in safe_files if file.file_id not in due_paths
    }
    verdict_overrides.update(dict.fromkeys(reader.unreadable, UNREADABLE))
    final_verdicts = [
        (
            file_id,
            path,
            batch,
            line_counts.get(file_id, 0),
            verdict_overrides.get(file_id, verdict),
        )
        for file_id, path, batch, _, verdict in verdicts
    ]
    return Landing(
        files_df,
        lines_df,
        zone_path,
        default_batch,
        create_small_df(spark, final_verdicts, preflight_df.schema),
    )


class _LandingFileReader:
    """Reads files on the executors, given their URIs by file id. Records unreadable files instead of raising.

    Spark skips hidden files, so these are read in place through a link with a visible name in a Hadoop ViewFs
    mount table, which is defined only in the read options.
    """

    def __init__(self, spark: SparkSession, uris: Mapping[int, str]) -> None:
        self._spark, self._uris = spark, dict(uris)
        # Make ViewFs reuse the application's connections instead of opening its own.
        self._options = {"fs.viewfs.enable.inner.cache": "false"}
        mount_table = f"landed-{uuid.uuid4().hex}"
        for file_id, uri in uris.items():
            if is_hidden(uri):
                # Keep the extension, which selects the compression codec. Spark lowercases option keys.
                link = f"/{mount_table}/{file_id}{posixpath.basename(uri).lower()}"
                self._options[f"fs.viewfs.mounttable.{mount_table}.link.{link}"] = uri
                self._uris[file_id] = f"viewfs://{mount_table}{link}"
        self.unreadable: set[int] = set()

    def each(
        self, file_ids: Iterable[int], action: Callable[[DataFrame], T]
    ) -> dict[int, T]:
        """Run an action on each file's lines separately and return the results by file id."""
        results = {}

        def process_file(file_id: int) -> None:
            try:
                results[file_id] = action(self._text([file_id]))
            except (Py4JJavaError, PySparkException) as error:
                self._blame([file_id], error)

        run_concurrently(
            self._spark,
            *(partial(process_file, file_id) for file_id in file_ids),
            at_once=_MAX_CONCURRENT_FILES,
        )
        return results

    def numbered_lines(self, file_ids: set[int]) -> DataFrame:
        """Read file splits in parallel and number the lines. Splits hold consecutive lines and are ordered by offset."""
        while remaining_ids := sorted(file_ids - self.unreadable):
            lines_df = self._text(remaining_ids).select(
                F.col("_metadata.file_path").alias("uri"),
                F.col("_metadata.file_block_start").alias("stretch"),
                F.col("value").alias("line_text"),
            )
            try:
                numbered_df = number_sorted_rows(lines_df, ["uri"], "line_no")
            except (Py4JJavaError, PySparkException) as error:
                self._blame(remaining_ids, error)
                continue
            files_df = create_small_df(
                self._spark,
                [
                    (file_id, _strip_uri_prefix(self._uris[file_id]))
                    for file_id in remaining_ids
                ],
                LANDING_FILES,
            )
            with_path_df = numbered_df.withColumn(
                "file_path", F.regexp_replace("uri", _URI_PREFIX_PATTERN, "")
            )
            return with_path_df.join(as_lookup(files_df), "file_path").select(
                *LANDING_LINES.names
            )
        return create_small_df(self._spark, [], LANDING_LINES)

    def _text(self, file_ids: Iterable[int]) -> DataFrame:
        return self._spark.read.options(**self._options).text(
            [self._uris[file_id] for file_id in file_ids]
        )

    def _blame(self, file_ids: Iterable[int], error: Exception) -> None:
        """Mark the file named in a Spark read error as unreadable. Re-raise if it names none of these files."""
        match = re.search(
            r"\[FAILED_READ_FILE\S*\] Encountered error while reading file (\S+)\.\s",
            str(error),
        )
        failed_ids = [
            file_id
            for file_id in file_ids
            if match
            and _strip_uri_prefix(match[1]) == _strip_uri_prefix(self._uris[file_id])
        ]
        if not failed_ids:
            raise error
        log.debug("Could not read %s", match[1], exc_info=error)
        self.unreadable.update(failed_ids)


def _list_files(
    storage: Storage, uri: str, zone_path: str, may_be_due: Callable[[str | None], bool]
) -> Iterable[str]:
    """List the file paths at a URI, without scheme or authority.

    A URI outside the landing zone is returned without being accessed, and is rejected later.
    """
    if not storage.holds(uri) or ".." in uri:
        return [uri]
    path = posixpath.normpath(_strip_uri_prefix(uri))
    if not f"{path}/".startswith(f"{zone_path}/"):
        return [path]
    if not storage.exists(path):
        raise FileNotFoundError(uri)
    if not storage.is_folder(path):
        return [path]
    return storage.files_under(
        path, descend=lambda folder: may_be_due(parse_folder_batch_id(folder))
    )


def _strip_uri_prefix(uri: str) -> str:
    return re.sub(_URI_PREFIX_PATTERN, "", uri)
