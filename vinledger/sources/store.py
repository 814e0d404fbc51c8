"""A versioned store that publishes multiple outputs atomically.

Jobs write to new subfolders and then publish a small, numbered commit file that lists
the subfolders of each output. Readers see the previous commit until that file exists,
so a job that fails midway has no visible effect. Each commit has a label, such as a
run id, which lets a retried job detect that its work is already published. Nothing is
overwritten or deleted, so all earlier commits remain readable.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vinledger.operators.concurrency import run_concurrently
from vinledger.sources.filesystem import FileSystem
from vinledger.sources.scratch import COMPRESSED_WRITE_OPTIONS, create_scratch_folder

Outputs = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Commit:
    """A published snapshot that maps each output to its data folders."""

    number: int
    label: str
    outputs: Outputs

    def folders(self, output: str) -> list[str]:
        """Return the folders of `output`, or an empty list if it is empty or was never written."""
        return list(self.outputs.get(output, ()))


class Store:
    """Versioned outputs under `root`, which defaults to a scratch folder for this application."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or create_scratch_folder(spark)).rstrip("/")
        self.files = FileSystem(spark, self.root)

    def commit(self, number: int) -> Commit:
        """Load a commit by number. Commit 0 represents the empty store."""
        if number == 0:
            return Commit(0, "", {})
        manifest = json.loads(self.files.read_text(self._commit_path(number)))
        outputs = {
            output: [f"{self.root}/{folder}" for folder in folders]
            for output, folders in manifest["outputs"].items()
        }
        return Commit(number, manifest["label"], outputs)

    def head(self) -> Commit:
        """Return the latest commit, using binary search since commit numbers are consecutive."""
        upper_bound = 1
        while self._is_published(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._is_published(n),
        )
        return self.commit(latest_number)

    def find(self, label: str) -> Commit | None:
        """Return the latest commit published under `label`, if any."""
        attempts = sorted(
            map(int, self.files.list_names(self._label_path(label))), reverse=True
        )
        commits = (
            self.commit(number) for number in attempts if self._is_published(number)
        )
        return next((commit for commit in commits if commit.label == label), None)

    def new_folder(self, output: str, suffix: str = "") -> str:
        """Return a unique path for a new data folder of `output`."""
        return f"{self.root}/{output}/{uuid4().hex}{suffix}"

    def write(self, output: str, df: DataFrame) -> str:
        """Write `df` as Parquet without publishing it, and return the folder."""
        folder = self.new_folder(output)
        df.write.parquet(folder, **COMPRESSED_WRITE_OPTIONS)
        return folder

    def write_split(
        self, output: str, df: DataFrame, flag_col: str
    ) -> tuple[list[str], list[str]]:
        """Write `df` in one pass, partitioned by `flag_col`; return the true and false folders."""
        folder = self.new_folder(output)
        df.write.partitionBy(flag_col).parquet(folder, **COMPRESSED_WRITE_OPTIONS)

        def get_partition_folders(value: str) -> list[str]:
            path = f"{folder}/{flag_col}={value}"
            return [path] if self.files.exists(path) else []

        return get_partition_folders("true"), get_partition_folders("false")

    def publish(self, base: Commit, label: str, changes: Outputs) -> Commit:
        """Commit `changes` on top of `base`; fail if another job has committed since `base`."""
        commit = Commit(base.number + 1, label, {**base.outputs, **changes})
        relative_paths = {
            output: [folder.removeprefix(f"{self.root}/") for folder in folders]
            for output, folders in commit.outputs.items()
        }
        manifest_json = json.dumps(
            {"label": label, "outputs": relative_paths}, indent=2
        )
        # Index the label first; `find` ignores entries whose commit was never published.
        self.files.make_folder(f"{self._label_path(label)}/{commit.number}")
        self.files.create_text(self._commit_path(commit.number), manifest_json)
        return commit

    def read(
        self, output: str, schema: str | StructType, commit: Commit | None = None
    ) -> DataFrame:
        """Read a Parquet output as of `commit` (default: latest); empty if never written."""
        return self.spark.read.schema(schema).parquet(
            *(commit or self.head()).folders(output)
        )

    def replace_all(self, label: str, **tables: DataFrame) -> Commit:
        """Replace the contents of several outputs in a single commit."""
        base = self.head()
        folders = run_concurrently(
            self.spark, lambda item: [self.write(*item)], tables.items()
        )
        return self.publish(base, label, dict(zip(tables, folders, strict=True)))

    def replace(self, output: str, df: DataFrame) -> DataFrame:
        """Replace the contents of `output` with `df` and read back the published rows."""
        return self.read(output, df.schema, self.replace_all(output, **{output: df}))

    def _is_published(self, number: int) -> bool:
        return self.files.exists(self._commit_path(number))

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:08d}.json"

    def _label_path(self, label: str) -> str:
        return f"{self.root}/_commits/label={quote(label, safe='')}"
