"""Raw data lake that stores uploaded files byte for byte under their object names.

Spark's writers generate file names and append line separators, and its readers skip empty files. Tasks therefore
write, list and read through the PyArrow filesystem API.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.sources.uploads import latest_uploads
from quotemart.storage.files import exists, make_folder, qualify_path
from quotemart.storage.scratch import materialize

# Names that are safe to use as paths. File names must contain a dot and folder names cannot, so they never collide.
_PLAIN_NAME = re.compile(
    r"(?:[A-Za-z0-9][\w=-]*/)*[A-Za-z0-9][\w-]*(?:\.[\w-]+)+", re.ASCII
)
_MAX_PLAIN_LENGTH = 200
_HASHED_FOLDER = "~hashed"
_BYTES_PER_BATCH = 16 * 1024**2
_LISTING_SCHEMA = "path string, object_name string, modified_micros bigint"


def publish_uploads(uploads: DataFrame, lake: str) -> DataFrame:
    """Store the latest upload of each object in the ``lake`` folder, replacing any older version.

    Returns one row per object: the stored ``upload_id``, the number of ``uploads`` with that name, and the
    ``size_bytes`` and ``sha256`` of the file as read back. Content is not validated.
    """
    return store_objects(
        latest_uploads(uploads).select(
            "object_name", "upload_id", "uploads", "content"
        ),
        lake,
    )


def store_objects(objects: DataFrame, lake: str) -> DataFrame:
    """Store each row's ``content`` under its ``object_name``, which must be unique. Unchanged files are skipped.

    Returns the rows with the stored file's ``size_bytes`` and ``sha256`` in place of the content.
    """
    root = qualify_path(objects.sparkSession, lake)
    make_folder(objects.sparkSession, root)

    def store_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, base_path = _open_file_system(root)
        for batch in batches:
            contents = zip(batch["object_name"], batch.pop("content"), strict=True)
            file_stats = [
                _store_object(file_system, base_path, name, data)
                for name, data in contents
            ]
            yield batch.join(
                pd.DataFrame(
                    file_stats, columns=["size_bytes", "sha256"], index=batch.index
                )
            )

    schema = (
        f"{objects.drop('content').schema.toDDL()}, size_bytes bigint, sha256 string"
    )
    return materialize(
        objects.withColumn("content", F.col("content").cast("binary")).mapInPandas(
            store_batches, schema
        )
    )


def list_objects(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List the files at or under ``path`` whose object names match the glob ``pattern``, including empty files.

    ``object_name`` is the path relative to the folder, or the original name of a hashed file. Files and
    folders starting with a dot or an underscore are ignored. Subfolders are listed in parallel tasks.
    """
    root = qualify_path(spark, path)
    if not exists(spark, root):
        raise FileNotFoundError(root)

    def list_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            file_system, base_path = _open_file_system(root)
            for batch in batches:
                is_folder = batch["object_name"].isna()
                yield batch[~is_folder]
                for folder in batch["path"][is_folder]:
                    yield pd.DataFrame(
                        _list_entries(
                            file_system, base_path, folder, recursive, pattern
                        ),
                        columns=batch.columns,
                    )

        return entries.mapInPandas(expand_folders, _LISTING_SCHEMA)

    root_entry = spark.sql(
        "SELECT '' AS path, string(NULL) AS object_name, 0L AS modified_micros"
    )
    top_level = list_folders(root_entry, recursive=False).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return materialize(list_folders(top_level, recursive=True))


def read_as_uploads(
    spark: SparkSession, path: str, listing: DataFrame | None = None
) -> DataFrame:
    """Read all objects at ``path``, or only those in ``listing``, as upload log rows ready for loading.

    A modified file is treated as a newer upload of the same object.
    """
    root = qualify_path(spark, path)

    def read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, _ = _open_file_system(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, file_path in enumerate(batch["path"], 1):
                contents.append(_read_bytes(file_system, file_path))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch.iloc[end - len(contents) : end].assign(content=contents)
                    contents, buffered_bytes = [], 0

    listing = list_objects(spark, path) if listing is None else listing
    repartitioned = listing.repartition(spark.sparkContext.defaultParallelism, "path")
    objects = repartitioned.mapInPandas(
        read_batches, f"{_LISTING_SCHEMA}, content binary"
    )
    return materialize(
        objects.select(
            F.xxhash64("object_name", "modified_micros", "content").alias("upload_id"),
            "object_name",
            F.timestamp_micros("modified_micros").alias("uploaded_at"),
            F.col("content").cast("string").alias("content"),
        )
    )


def fetch_object(spark: SparkSession, lake: str, object_name: str) -> bytes:
    """Return the stored bytes of an object."""
    file_system, base_path = _open_file_system(qualify_path(spark, lake))
    return _read_bytes(file_system, f"{base_path}/{object_path(object_name)}")


def object_path(object_name: str) -> str:
    """Return an object's path relative to the lake root.

    Names that are unsafe as paths, such as ``../x``, are hashed. The original name is kept in a hidden sidecar file.
    """
    if len(object_name) <= _MAX_PLAIN_LENGTH and _PLAIN_NAME.fullmatch(object_name):
        return object_name
    return f"{_HASHED_FOLDER}/{hashlib.sha256(object_name.encode()).hexdigest()}"


def _name_sidecar_path(path: str) -> str:
    return "{}/.{}.name".format(*posixpath.split(path))


def _open_file_system(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", root), safe=":/@"))


def _list_entries(
    file_system: fs.FileSystem,
    base_path: str,
    folder: str,
    recursive: bool,
    pattern: str,
) -> Iterator[tuple]:
    """Yield listing rows for ``folder``, defaulting to ``base_path``. Subfolders not yet listed have a null name."""
    entries = [file_system.get_file_info(folder or base_path)]
    if not entries[0].is_file:
        entries = file_system.get_file_info(
            fs.FileSelector(folder or base_path, recursive=recursive)
        )
    for entry in entries:
        name = entry.path[len(base_path) :].lstrip("/") or entry.base_name
        if any(part.startswith((".", "_")) for part in name.split("/")):
            continue
        if entry.is_file:
            if name.startswith(f"{_HASHED_FOLDER}/"):
                name = _read_bytes(file_system, _name_sidecar_path(entry.path)).decode()
            if fnmatchcase(name, pattern):
                yield entry.path, name, entry.mtime_ns // 1000
        elif not recursive:
            yield entry.path, None, 0


def _read_bytes(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _store_object(
    file_system: fs.FileSystem, lake: str, object_name: str, data: bytes
) -> tuple[int, str]:
    path = f"{lake}/{object_path(object_name)}"
    stored_data = (
        _read_bytes(file_system, path)
        if file_system.get_file_info(path).size == len(data)
        else None
    )
    if stored_data != data:
        if path.startswith(f"{lake}/{_HASHED_FOLDER}/"):
            _write_atomically(
                file_system, _name_sidecar_path(path), object_name.encode()
            )
        _write_atomically(file_system, path, data)
        stored_data = _read_bytes(file_system, path)
    return len(stored_data), hashlib.sha256(stored_data).hexdigest()


def _write_atomically(file_system: fs.FileSystem, path: str, data: bytes) -> None:
    """Write to a hidden temp file and rename it, so failed or duplicate task attempts never expose a partial file."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(data)
    file_system.move(temp_path, path)
