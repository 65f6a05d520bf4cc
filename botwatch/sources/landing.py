"""The landing folder of JSON-lines event files.

Files are split on line feeds, so every line keeps its exact text (byte-order
marks and carriage returns included, blank lines kept) and its 1-based number in
the file. A large file is read in several tasks: each numbers the lines of its
part, and sums over the parts ahead of it give the numbers in the file. As a
stream the folder is read with the file source, a whole file at a time, which
records the files it has read in the checkpoint, so a restart reads no file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _split_lines(files: DataFrame) -> DataFrame:
    text = F.col("value")
    # A final line feed ends the last line; it does not start an empty one.
    body = F.when(F.endswith(text, F.lit("\n")), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    lines = files.select(F.col("_metadata.file_path").alias("path"),
                         F.posexplode(F.split(body, "\n")).alias("pos", "value"),
                         (F.length(text) == 0).alias("empty_file"))
    return (lines.filter(~F.col("empty_file"))
                 .select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "value"))


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*.jsonl") -> DataFrame:
    """Lines of every file under ``folder`` (recursively) as ``path, line_no, value``."""
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
                     F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("row"), "value"))
    parts = lines.groupBy("path", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"), F.max("size").alias("size"),
                                              F.sum(F.octet_length("value") + 1).alias("read"))
    of_file = Window.partitionBy("path")
    ahead = of_file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # The reader drops a byte-order mark. Its three bytes are then missing from the lines; one for the last line's end may be too many.
    parts = parts.select("path", "part", "first", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"),
                         (F.max("size").over(of_file) - F.sum("read").over(of_file) >= 2).alias("marked"))
    numbered = lines.join(parts, ["path", "part"]).withColumn("line_no", F.col("row") - F.col("first") + F.col("before") + 1)
    with_mark = F.when(F.col("marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return numbered.select("path", "line_no", with_mark.alias("value"))


def stream_landing_folder(spark: SparkSession, folder: str, glob: str = "*.jsonl",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of files as they appear in ``folder``, each file once."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _split_lines(reader.text(folder, wholetext=True))
