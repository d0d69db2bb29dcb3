"""Intermediate tables that are written once and read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmetry.session import remove_made_folder, work_dir


class Stored:
    """``frame`` written as Parquet in the shared folder and read back.

    Later jobs start from the files, so a lost executor costs no repeated
    work.  ``drop`` deletes the files once nothing reads them any more.
    """

    def __init__(self, frame: DataFrame, name: str):
        self._spark = frame.sparkSession
        self._path = work_dir(self._spark, name)
        frame.write.parquet(self._path)
        self.frame = self._spark.read.schema(frame.schema).parquet(self._path)

    def drop(self) -> None:
        remove_made_folder(self._spark, self._path)
