"""Schema audit of Avro container files, reading only their headers.

A container file starts with the magic bytes ``Obj\\x01`` and a metadata map (``avro.schema``,
``avro.codec``) before the first data block.  The files are listed with the ``binaryFile``
source selecting only the path, so file contents are not loaded; each task opens its files and
reads just the header bytes.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.files import list_names, write_small_text

# The header reader runs on the executors; ship this module's code with the task instead of
# requiring the package to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's names of object stores, and those of the library that opens the headers.
SCHEMES = {"s3a": "s3", "s3n": "s3"}
MAGIC = b"Obj\x01"

AUDIT_SCHEMA = ("file string, codec string, record_name string, record_namespace string, field_name string, "
                "field_position int, field_type string, field_doc string")


class _Reader:
    """Reads the bytes of a stream on demand, so only the header is fetched."""

    def __init__(self, stream, chunk: int = 4096):
        self.stream, self.chunk, self.buf, self.pos = stream, chunk, b"", 0

    def read(self, n: int) -> bytes:
        while len(self.buf) - self.pos < n:
            more = self.stream.read(self.chunk)
            if not more:
                raise EOFError("truncated Avro header")
            self.buf += more
        out = self.buf[self.pos:self.pos + n]
        self.pos += n
        return out

    def long(self) -> int:
        shift, acc = 0, 0
        while True:
            b = self.read(1)[0]
            acc |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                return (acc >> 1) ^ -(acc & 1)

    def bytes_(self) -> bytes:
        return self.read(self.long())


def read_header(stream) -> dict[str, bytes]:
    """The metadata map of an Avro container file."""
    r = _Reader(stream)
    if r.read(4) != MAGIC:
        raise ValueError("not an Avro container file")
    meta: dict[str, bytes] = {}
    while True:
        count = r.long()
        if count == 0:
            return meta
        if count < 0:
            count = -count
            r.long()
        for _ in range(count):
            key = r.bytes_().decode("utf-8")
            meta[key] = r.bytes_()


def type_name(t) -> str:
    """An Avro type as text: primitive and named types by name, a union as its members joined by
    ',', a complex type by its kind."""
    if isinstance(t, list):
        return ",".join(type_name(x) for x in t)
    if isinstance(t, dict):
        return str(t.get("type"))
    return str(t)


def header_rows(path: str, meta: dict[str, bytes]) -> list[tuple]:
    schema = json.loads(meta["avro.schema"].decode("utf-8"))
    codec = meta.get("avro.codec", b"null").decode("utf-8")
    name, namespace = schema.get("name"), schema.get("namespace")
    if name and "." in name and namespace is None:
        namespace, name = name.rsplit(".", 1)
    return [(path, codec, name, namespace, f["name"], i, type_name(f["type"]), f.get("doc"))
            for i, f in enumerate(schema.get("fields", []))]


def _open(path: str):
    """Open a file by the path that Spark lists, which is not escaped."""
    from pyarrow import fs
    scheme, rest = path.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem().open_input_stream("/" + rest.lstrip("/"))
    filesystem, inner = fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}")
    return filesystem.open_input_stream(inner)


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]
    for batch in batches:
        rows: list[tuple] = []
        for path in batch["path"]:
            with _open(path) as stream:
                rows.extend(header_rows(path, read_header(stream)))
        yield pd.DataFrame(rows, columns=cols).astype({"field_position": "int32"})


def avro_schema_audit(spark: SparkSession, folder: str, pattern: str = "*.avro") -> DataFrame:
    """One row per Avro file of ``folder`` and top-level field of the schema in its header:
    file, codec ('null' when uncompressed), record name and namespace, field name, position, type
    and doc."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path"))
    return files.mapInPandas(_audit, AUDIT_SCHEMA)


SCHEMA_FIELDS = ("record_name string, record_namespace string, record_doc string, field_name string, "
                 "field_position int, field_type string, field_doc string")


def _embedded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The schema of each file, and the same text whatever the order of its keys."""
    for batch in batches:
        found = {}
        for path in batch["path"]:
            with _open(path) as stream:
                schema = json.loads(read_header(stream)["avro.schema"].decode("utf-8"))
            found[json.dumps(schema, sort_keys=True)] = json.dumps(schema, indent=2)
        yield pd.DataFrame({"same": list(found), "schema": list(found.values())}, dtype=object)


def save_avro_schemas(spark: SparkSession, folder: str, target: str, pattern: str = "*.avro") -> DataFrame:
    """Write each distinct schema in the headers of the folder's Avro files as a schema file
    ``target/<namespace>.<record>.avsc``, to encode other data or declare tables by.

    Headers are read and compared on the executors; only the distinct schemas, few whatever the number of files, come
    together.  Further schemas of one record name are numbered from 2.  Returns the fields of the written files.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder).select("path"))
    kinds = files.mapInPandas(_embedded, "same string, schema string").groupBy("same").agg(F.min("schema").alias("schema")).orderBy("same")
    used: dict[str, int] = {}
    for row in kinds.toLocalIterator():
        schema = json.loads(row["schema"])
        name = ".".join(filter(None, (schema.get("namespace"), schema["name"])))
        used[name] = used.get(name, 0) + 1
        write_small_text(spark, f"{target.rstrip('/')}/{name}{'' if used[name] == 1 else f'-{used[name]}'}.avsc", row["schema"])
    return read_schema_files(spark, target)


def _schema_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [c.split()[0] for c in SCHEMA_FIELDS.split(", ")]
    for batch in batches:
        rows = [(r[2], r[3], json.loads(text).get("doc"), *r[4:]) for text in batch["value"]
                for r in header_rows("", {"avro.schema": text.encode("utf-8")})]
        yield pd.DataFrame(rows, columns=cols).astype({"field_position": "int32"})


def read_schema_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per schema file of ``folder`` and field, with the record's name, namespace and doc."""
    if not list_names(spark, folder):
        return spark.createDataFrame([], SCHEMA_FIELDS)
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.avsc").mapInPandas(_schema_fields, SCHEMA_FIELDS)


def save_embedded_schema(spark: SparkSession, avro_file: str, schema_path: str) -> None:
    """Write the schema in the header of one Avro file (a URI or an absolute path) as a schema file, with
    its names, types and docs, to encode other data or declare tables by."""
    with _open(avro_file if ":" in avro_file else f"file:{avro_file}") as stream:
        schema = json.loads(read_header(stream)["avro.schema"].decode("utf-8"))
    write_small_text(spark, schema_path, json.dumps(schema, indent=2))
