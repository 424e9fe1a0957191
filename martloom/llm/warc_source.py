"""Python data source for reading and writing the ``warc`` format in Spark.

The reader bin-packs files into partitions of similar size. Predicates on the record type and other
headers are pushed down: headers are parsed first, and payloads are decoded only for matching records.
Executors access files through pyarrow, so the file system must be one that pyarrow supports.
"""

from __future__ import annotations

import io
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from gzip import BadGzipFile
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from martloom.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    payload_digest,
    extract_payload,
    scan_records,
)

# Columns included in every read, mapped to their standard WARC headers.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
    "content_length": "content-length",
}

SUFFIXES = (".warc", ".warc.gz")

PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20

_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 1024

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcDataSource(api.DataSource):
    """Recursively reads ``.warc`` and ``.warc.gz`` files from a directory, and writes ``.warc.gz`` files.

    Read options: ``column.<name>=<header>`` adds a header column, ``payloads=false`` skips all payloads,
    and ``partitionBytes`` and ``minPartitions`` control partition size. The ``intact`` column indicates
    whether the payload matches the record's base32 SHA-1 digest. It is null for revisits and when the
    payload or digest is unavailable. A corrupt file fails the read with an error that includes its path.

    Predicate pushdown requires ``pushdown=true``. Spark 4.1 reuses one reader per loaded DataFrame,
    so predicates pushed by one query would also filter later queries. ``read_warc`` enables pushdown
    and guards against this.

    Writes require ``headers`` (map) and ``block`` (binary) columns, and roll over to a new file after ``fileBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        header_types = {
            name: LongType() if name == "content_length" else StringType()
            for name in _get_header_columns(self.options)
        }
        reserved_types = {
            "headers": MapType(StringType(), StringType()),
            "payload": BinaryType(),
            "intact": BooleanType(),
            "file": StringType(),
        }
        if conflicts := header_types.keys() & reserved_types.keys():
            raise ValueError(f"a header column can't be named {conflicts.pop()}")
        return StructType(
            [
                StructField(name, data_type)
                for name, data_type in (header_types | reserved_types).items()
            ]
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self.options = options
        self.schema = schema
        self.columns = _get_header_columns(options)
        self.tests: list[Callable[[dict], bool | None]] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        pushdown_enabled = self.options.get("pushdown", "false").lower() == "true"
        for condition in filters:
            if pushdown_enabled and (
                predicate := _compile_filter(condition, self.columns)
            ):
                self.tests.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack files into partitions, largest first. Files stay whole because gzip is not splittable."""
        fs, root = _resolve_filesystem(self.options["path"])
        root_info = fs.get_file_info(root)
        file_infos = (
            [root_info]
            if root_info.is_file
            else fs.get_file_info(FileSelector(root, recursive=True))
        )
        archives = [
            info
            for info in file_infos
            if info.is_file and (info is root_info or info.path.endswith(SUFFIXES))
        ]
        bytes_per_partition = sum(info.size for info in archives) // int(
            self.options.get("minPartitions", 1)
        )
        target_bytes = min(
            int(self.options.get("partitionBytes", PARTITION_BYTES)),
            bytes_per_partition,
        )
        groups, remaining_bytes = [[]], target_bytes
        for archive in sorted(archives, key=lambda info: (-info.size, info.path)):
            if groups[-1] and archive.size > remaining_bytes:
                groups.append([])
                remaining_bytes = target_bytes
            groups[-1].append(archive.path)
            remaining_bytes -= archive.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        fs = _resolve_filesystem(self.options["path"])[0]
        schema = to_arrow_schema(self.schema)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(fs, path) for path in partition.value
        ):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, fs: FileSystem, path: str) -> Iterator[dict]:
        include_payloads = self.options.get("payloads", "true").lower() != "false"
        try:
            with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
                for headers, read_block in scan_records(file):
                    row = {
                        column: headers.get(header)
                        for column, header in self.columns.items()
                    }
                    row.update(
                        content_length=int(headers["content-length"]),
                        headers=headers,
                        file=path,
                    )
                    if all(predicate(row) for predicate in self.tests):
                        yield (
                            row | _decode_payload(headers, read_block())
                            if include_payloads
                            else row
                        )
        except (CorruptArchiveError, BadGzipFile, EOFError, zlib.error) as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes to staging files that readers ignore, and commits only those from task attempts that Spark accepts."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.folder = options["path"]
        self.file_bytes = int(options.get("fileBytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, root = _resolve_filesystem(self.folder)
        fs.create_dir(root)
        records = (
            encode_record(headers or [], block.as_py() or b"")
            for batch in iterator
            for headers, block in zip(batch["headers"].to_pylist(), batch["block"])
        )
        names = []
        for first_record in records:
            names.append(uuid.uuid4().hex)
            with fs.open_output_stream(
                _staging_path(root, names[-1]), compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, root = _resolve_filesystem(self.folder)
        for name in chain.from_iterable(message.names for message in messages):
            fs.move(_staging_path(root, name), f"{root}/{name}.warc.gz")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        fs, root = _resolve_filesystem(self.folder)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            fs.delete_file(_staging_path(root, name))


def _staging_path(root: str, name: str) -> str:
    return f"{root}/.{name}.open"


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location to a pyarrow file system and path.

    Hadoop URIs are unescaped and may use the s3a or s3n scheme, so they are normalised first.
    """
    is_uri = re.match(r"\w+:/", location)
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@") if is_uri else location
    )


def _get_header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_columns = {
        key.removeprefix("column."): options[key].lower()
        for key in options
        if key.startswith("column.")
    }
    return HEADER_COLUMNS | dict(sorted(extra_columns.items()))


def _decode_payload(headers: dict[str, str], block: bytes) -> dict:
    payload = extract_payload(headers, block)
    expected_digest = headers.get("warc-payload-digest", "")
    can_verify = (
        re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
        and headers.get("warc-type") != "revisit"
    )
    return {
        "payload": payload,
        "intact": payload_digest(payload) == expected_digest if can_verify else None,
    }


def _compile_filter(
    condition: api.Filter, columns: Mapping[str, str]
) -> Callable[[dict], bool | None] | None:
    """Compile a Spark filter into a row predicate that follows SQL three-valued logic.

    Return None if the filter is unsupported or references anything other than a header column.
    """
    if isinstance(condition, api.Not):
        child_predicate = _compile_filter(condition.child, columns)
        return child_predicate and (
            lambda row: None if (result := child_predicate(row)) is None else not result
        )
    column, *nested = condition.attribute
    if nested or column not in columns:
        return None
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return lambda row: (row[column] is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return lambda row: row[column] == condition.value
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    )
