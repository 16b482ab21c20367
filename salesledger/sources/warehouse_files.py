r"""Tables as gzipped text files for an SQL warehouse's bulk load, and reading them back.

Fields are separated by tabs and a file's first line names the columns. NULL is
``\N``, an empty text an empty field; nothing is quoted, escaped or trimmed.

Each export goes to a folder of its own under the target. The file
``manifest.json`` beside the folders lists the newest export's files with their
numbers of rows. It is replaced by one rename once the files are complete, so
whoever follows it loads the old export or the new one, never a part.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from salesledger.operators.storage import new_version
from salesledger.sources.report_tree import file_system

MANIFEST = "manifest.json"
NULL = r"\N"
# Spark numbers the rows of each partition from a multiple of this.
_ROWS_PER_PARTITION = 1 << 33


def _header(schema: StructType) -> str:
    return "\t".join(schema.names)


def _field(name: str, schema: StructType) -> Column:
    value = F.col(name)
    if isinstance(schema[name].dataType, StringType):
        unwritable = value.rlike(r"[\t\n]") | (value == F.lit(NULL))
        value = F.when(
            unwritable, F.raise_error(F.concat(F.lit(f"{name} can't be written to a load file: "), value))
        ).otherwise(value)
    return F.coalesce(value.cast("string"), F.lit(NULL))


def write_load_files(table: DataFrame, target: str) -> None:
    """Replace the export in ``target`` by the rows of ``table``.

    A text with a tab or line feed, or one that reads as NULL, fails the job, and
    the export before it stays. So do the files of earlier exports, which a load
    may still be reading. At least one column must be a number or a date.
    """
    spark = table.sparkSession
    folder = new_version()
    line = F.concat_ws("\t", *(_field(name, table.schema) for name in table.columns))
    # Each task writes one file; its first row brings the header along.
    is_first = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    header = F.when(is_first, F.lit(_header(table.schema) + "\n")).otherwise(F.lit(""))
    lines = table.select(F.concat(header, line).alias("line"))
    lines.write.options(compression="gzip", lineSep="\n", maxRecordsPerFile=0).text(f"{target}/{folder}")

    # Counted in the finished files: one row here for each of them.
    counts = _rows(spark, [f"{target}/{folder}"], table.schema).groupBy("_metadata.file_name").count().collect()
    entries = [{"url": f"{target}/{folder}/{name}", "rows": rows} for name, rows in sorted(map(tuple, counts))]
    _replace(spark, f"{target}/{MANIFEST}", json.dumps({"entries": entries}, indent=1))


def _replace(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers find the old text or the new one in full."""
    jvm = spark.sparkContext._jvm
    files, hadoop_path = file_system(spark, path)
    staged, place = hadoop_path(f"{path}.{new_version()}"), hadoop_path(path)
    out = files.create(staged)
    out.write(bytearray(text.encode()))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        files.getUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    context.rename(files.makeQualified(staged), files.makeQualified(place), how)


def _rows(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """The lines of load files without the headers; no row equals one, as a number or date is no column name."""
    return spark.read.option("lineSep", "\n").text(paths).where(F.col("value") != F.lit(_header(schema)))


def manifest(spark: SparkSession, target: str) -> list[dict]:
    """The files (url, rows) of the newest export."""
    return json.loads(spark.read.text(f"{target}/{MANIFEST}", wholetext=True).first()[0])["entries"]


def read_load_files(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """What a bulk load reads from the files that the manifest in ``target`` lists."""
    paths = [entry["url"] for entry in manifest(spark, target)]
    if not paths:
        return spark.createDataFrame([], schema)
    fields = _rows(spark, paths, schema).select(F.split("value", "\t", -1).alias("fields"))
    return fields.select(
        *(
            F.nullif(F.col("fields")[i], F.lit(NULL)).cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        )
    )
