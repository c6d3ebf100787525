"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MOST_MOVERS = 32
_FILES_PER_MOVER = 4


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a folder's direct children by name. A file lists its own name; a missing path gives an empty list."""
    fs, hadoop_path = resolve_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively collect file sizes in bytes, keyed by relative path. Hidden files and folders are skipped."""
    fs, hadoop_path = resolve_path(spark, folder)
    sizes = {}
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            sizes |= {
                f"{name}/{child}": size
                for child, size in get_data_file_sizes(
                    spark, f"{folder}/{name}"
                ).items()
            }
        else:
            sizes[name] = status.getLen()
    return sizes


def move_files(
    spark: SparkSession, source: str, target: str, names: Collection[str]
) -> None:
    """Move files from ``source`` to ``target``, preserving relative paths.

    Moves run in parallel because each rename is a copy on an object store.
    """
    fs, origin = resolve_path(spark, source)
    _, destination = resolve_path(spark, target)
    for folder in {"", *(name.rpartition("/")[0] for name in names)}:
        fs.mkdirs(destination.suffix(f"/{folder}"))
    with ThreadPoolExecutor(
        min(_MOST_MOVERS, len(names) // _FILES_PER_MOVER + 1)
    ) as pool:
        futures = [pool.submit(_move, fs, origin, destination, name) for name in names]
    for future in futures:
        future.result()


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all data files from ``source`` to ``target``, preserving relative paths.

    Marker files are not moved. Spark gives each output file a unique name, so nothing is overwritten, and
    retrying after an interruption moves the remaining files.
    """
    move_files(spark, source, target, get_data_file_sizes(spark, source))


def _move(files, origin, destination, name: str) -> None:
    if not files.rename(origin.suffix(f"/{name}"), destination.suffix(f"/{name}")):
        raise OSError(f"could not move {name} from {origin} to {destination}")
