"""JSON Lines report archive with one directory per election and stable paths across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earlytally.functions.text import safe_folder_name, resolve_folder_name
from earlytally.operators.small import literal_frame
from earlytally.schemas import TEXT, extend, schema_of
from earlytally.storage.files import HadoopFileSystem

_REPORT_FILE_NAME = "report.json"


class Archive:
    """Reports stored as plain JSON Lines at ``<path>/<election>/report.json``.

    A report contains only aggregates, so it is a single file that a rerun replaces atomically. An
    interrupted job therefore leaves no partial reports and keeps the ones it already completed.
    """

    def __init__(self, spark: SparkSession, path: str, report_schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = extend(schema_of(ElectionName=TEXT), report_schema)
        self._files = HadoopFileSystem(spark)

    def read(self, election: str | None = None) -> DataFrame:
        """Read all reports, or scan only the directory of the given election."""
        path = (
            self.path
            if election is None
            else f"{self.path}/{resolve_folder_name(self.spark, election)}"
        )
        if not self._files.names(path):
            return literal_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).json(path, recursiveFileLookup=True)

    def replace(self, reports: DataFrame, election: str | None = None) -> None:
        """Overwrite one election's report with `reports`, or the whole archive by default."""
        if election is None:
            target_dirs = self._files.names(self.path)
        else:
            target_dirs = [resolve_folder_name(self.spark, election)]
        stale_dirs = set(target_dirs) - self.add(reports)
        with self._files.staging_folder(self.path) as staging_dir:
            for dir_name in stale_dirs:
                if self._files.exists(f"{self.path}/{dir_name}/{_REPORT_FILE_NAME}"):
                    self._files.write_text(f"{staging_dir}/{_REPORT_FILE_NAME}", "")
                    self._files.move_over(
                        f"{staging_dir}/{_REPORT_FILE_NAME}",
                        f"{self.path}/{dir_name}/{_REPORT_FILE_NAME}",
                    )

    def add(self, reports: DataFrame) -> set[str]:
        """Write one report per election in `reports` and return the directory names written."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        df = reports.select(
            *self.schema.names, safe_folder_name("ElectionName").alias("folder")
        )
        writer = df.repartition(num_partitions, "folder").write.option(
            "maxRecordsPerFile", 0
        )
        written_dirs = set()
        with self._files.staging_folder(self.path) as staging_dir:
            writer.partitionBy("folder").json(
                f"{staging_dir}/parts", ignoreNullFields=False
            )
            for dir_name, part_file in self._files.only_files(
                f"{staging_dir}/parts"
            ).items():
                self._files.make_folder(f"{self.path}/{dir_name}")
                self._files.move_over(
                    part_file, f"{self.path}/{dir_name}/{_REPORT_FILE_NAME}"
                )
                written_dirs.add(dir_name)
        return written_dirs
