"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def input_files(df: DataFrame) -> DataFrame:
    """Return the URI of each input file of `df` in a `value` column, including empty files."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    # Keep the file listing in the JVM, where it is already in memory.
    array_seq = getattr(jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def address(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def list_names(self, folder: str) -> list[str]:
        """Return the entry names in a small folder, or an empty list if it doesn't exist."""
        entries = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def hidden_files(self, folder: str) -> list[str]:
        """Recursively list non-empty paths that Spark ignores due to a '_' or '.' name prefix."""
        hidden_paths, parent_glob = [], folder.rstrip("/")
        while self._files.globStatus(self._path(f"{parent_glob}/*")):
            entries = self._files.globStatus(self._path(f"{parent_glob}/[_.]*"))
            hidden_paths += [entry.getPath() for entry in entries]
            parent_glob += "/[!_.]*"
        non_empty = (
            path
            for path in hidden_paths
            if self._files.getContentSummary(path).getLength()
        )
        return [path.toUri().getPath() for path in non_empty]

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file; raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        target = self._path(path)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(path)


class TemporaryFolder(FileSystem):
    """A new folder under `parent` that is deleted on application exit or by `remove`."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/vinledger-{uuid4().hex}"
        self._made = self._path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
