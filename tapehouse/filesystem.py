"""File utilities that Spark's writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Use the raw local file system to avoid writing hidden checksum files next to the output.
        fs = fs.getRawFileSystem()
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each entry name in ``folder`` to its size in bytes; empty if the folder is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, as it appears in file listings."""
    return _resolve_path(spark, path)[1].toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_data_files(
    spark: SparkSession, folder: str, subfolders: Sequence[str]
) -> dict[str, int]:
    """Map ``<subfolder>/<name>`` to size for non-hidden files under the ``subfolders`` globs."""
    if not subfolders:
        return {}
    fs, hadoop_path = _resolve_path(spark, folder)
    pattern = f"{escape_glob(hadoop_path.toString())}/{{{','.join(subfolders)}}}/[!._]*"
    return {
        "/".join(status.getPath().toString().split("/")[-2:]): status.getLen()
        for status in fs.globStatus(_get_hadoop_class(spark, "fs.Path")(pattern))
    }


def read_first_parquet_columns(df: DataFrame) -> list[list[str]]:
    """Read the leaf column paths from the Parquet footer of the first input file, if any.

    Reading the footer directly avoids the job that Spark's schema inference would trigger.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return []
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(spark._jvm.java.net.URI(files[0]))
    file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        paths = reader.getFileMetaData().getSchema().getPaths().toArray()
        paths_str = spark._jvm.java.util.Arrays.deepToString(paths)
    return [path.split(", ") for path in paths_str[2:-2].split("], [")]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write text via a temporary file, so an interruption never leaves ``path`` incomplete."""
    folder, _, name = path.rpartition("/")
    write_text(spark, f"{path}.partial", text)
    move_files(spark, folder, folder, {f"{name}.partial": name})


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move_files(
    spark: SparkSession, source: str, target: str, names: Mapping[str, str]
) -> None:
    """Move files from ``source`` to ``target``, atomically overwriting each destination file."""
    (fs, source_dir), (_, target_dir) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    if fs.getUri().getScheme() == "file":
        source_dir = Path(source_dir.toUri().getPath())
        target_dir = Path(target_dir.toUri().getPath())
        for name, new_name in names.items():
            _move_mounted_file(source_dir / name, target_dir / new_name)
        return
    path_class = _get_hadoop_class(spark, "fs.Path")
    for name, new_name in names.items():
        fs.mkdirs(path_class(target_dir, new_name).getParent())
        _rename_with_overwrite(
            spark, path_class(source_dir, name), path_class(target_dir, new_name)
        )


def _move_mounted_file(source: Path, target: Path) -> None:
    """Copy any checksum file, then replace the mounted file atomically, which Hadoop cannot do."""
    target.parent.mkdir(parents=True, exist_ok=True)
    checksum = source.with_name(f".{source.name}.crc")
    if checksum.exists():
        target.with_name(f".{target.name}.crc").write_bytes(checksum.read_bytes())
    source.replace(target)


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, label: str, keep_if: str | None = None
) -> Iterator[str]:
    """Create a temporary folder ``<label>.<random>`` and delete it when the context exits.

    If the block raises and the folder contains ``keep_if``, the folder is retained for recovery.
    """
    folder = f"{parent}/{label}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    succeeded = False
    try:
        yield folder
        succeeded = True
    finally:
        if succeeded or not (keep_if and exists(spark, f"{folder}/{keep_if}")):
            fs.delete(hadoop_path, True)


def concat_files(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    target: str,
    keep_parts: bool,
) -> None:
    """Concatenate the named part files in a staging folder and rename the result to ``target``.

    HDFS concat relinks blocks without copying data, but removes the part files. The fallback
    streams them into a temporary file with a fixed name, which a rerun overwrites if this run is
    interrupted.
    """
    fs, merged_path = _resolve_path(spark, f"{folder}/joined")
    target_fs, target_path = _resolve_path(spark, target)
    target_fs.mkdirs(target_path.getParent())
    parts = [_resolve_path(spark, f"{folder}/{name}")[1] for name in names]
    if not keep_parts and _can_relink(fs, target_fs, merged_path):
        fs.create(merged_path).close()
        fs.concat(merged_path, _to_java_array(spark, "fs.Path", parts))
    else:
        _, merged_path = _resolve_path(spark, f"{target}.partial")
        with closing(target_fs.create(merged_path, True)) as output:
            for part in parts:
                with closing(fs.open(part)) as source:
                    _get_hadoop_class(spark, "io.IOUtils").copyBytes(
                        source, output, 1 << 20
                    )
    _rename_with_overwrite(spark, merged_path, target_path)


def _can_relink(source_fs, target_fs, hadoop_path) -> bool:
    is_same_fs = source_fs.getUri().equals(target_fs.getUri())
    return is_same_fs and source_fs.hasPathCapability(
        hadoop_path, "fs.capability.paths.concat"
    )


def _rename_with_overwrite(spark: SparkSession, source, target) -> None:
    conf = spark._jsc.hadoopConfiguration()
    context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
        target.toUri(), conf
    )
    overwrite = _get_hadoop_class(spark, "fs.Options$Rename").OVERWRITE
    context.rename(
        source, target, _to_java_array(spark, "fs.Options$Rename", [overwrite])
    )


def _to_java_array(spark: SparkSession, class_name: str, items: Sequence):
    array = spark.sparkContext._gateway.new_array(
        _get_hadoop_class(spark, class_name), len(items)
    )
    for index, item in enumerate(items):
        array[index] = item
    return array
