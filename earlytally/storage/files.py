"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class HadoopFileSystem:
    """Hadoop FileSystem wrapper that uses the session's configuration and accepts string paths."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("fs.Path")

    def exists(self, path: str) -> bool:
        """Return True if a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names, sorted, excluding those that Spark treats as hidden."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        # Fetch the listing as one string, "{dir/a,dir/b}", to avoid a Py4J round trip per entry.
        paths = self._hadoop("fs.FileUtil").stat2Paths(fs.listStatus(hadoop_path))
        if not len(paths):
            return []
        listing = self._gateway.jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        parent_dir = paths[0].toString().rpartition("/")[0]
        names = f",{listing[1:-1]}".split(f",{parent_dir}/")[1:]
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def only_files(self, directory: str) -> dict[str, str]:
        """Map each partition value in `directory` to the path of its single data file."""
        files = {}
        for partition in self.names(directory):
            (name,) = self.names(f"{directory}/{partition}")
            files[partition.partition("=")[2]] = f"{directory}/{partition}/{name}"
        return files

    def is_empty_folder(self, path: str) -> bool:
        """Return True if `path` is an existing directory with no visible entries."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return False
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
                return False
        return True

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        self.concatenate(path, head=text)

    def concatenate(
        self,
        path: str,
        head: str,
        part_files: Sequence[str] = (),
        tail: str = "",
        trim_bytes: int = 0,
    ) -> None:
        """Write `head`, the concatenated `part_files` minus the last `trim_bytes`, then `tail`.

        The bytes are streamed, so memory use does not depend on the size of the part files.
        """
        fs, hadoop_path = self._locate(path)
        copy = self._gateway.jvm.org.apache.commons.io.IOUtils.copyLarge
        sizes = {
            part_file: fs.getFileStatus(self._path(part_file)).getLen()
            for part_file in part_files
        }
        remaining = max(sum(sizes.values()) - trim_bytes, 0)
        with closing(fs.create(hadoop_path, False)) as target:
            target.write(head.encode())
            for part_file, size in sizes.items():
                with closing(fs.open(self._path(part_file))) as source:
                    remaining -= copy(source, target, 0, min(size, remaining))
            target.write(tail.encode())

    def move_over(self, source: str, target: str) -> None:
        """Overwrite `target` by renaming `source`, so readers never see a partial file."""
        fs, hadoop_path = self._locate(target)
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            fs.getUri(), self._settings
        )
        file_context.rename(self._path(source), hadoop_path, options)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. `target` must not exist, but its parent directory must."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def enclosing_folders(self, path: str) -> Iterator[str]:
        """Yield the fully qualified path, followed by each of its ancestor directories."""
        fs, hadoop_path = self._locate(path)
        hadoop_path = fs.makeQualified(hadoop_path)
        while hadoop_path is not None:
            yield hadoop_path.toString().rstrip("/")
            hadoop_path = hadoop_path.getParent()

    @contextmanager
    def staging_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a hidden staging directory under `parent_dir` and delete it on context exit."""
        staging_dir = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(staging_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield staging_dir
        finally:
            fs.delete(hadoop_path, True)

    def session_folder(self, parent_dir: str) -> str:
        """Create a directory under `parent_dir` that is deleted when the application exits."""
        session_dir = f"{parent_dir}/stage-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(session_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return session_dir

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{class_name}")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
