"""One file per row: exports that other tools pick up by file name.

Spark's own writers name files by task; a filing export needs one JSON file
named after each filing.  The text of each file is built JVM-side
(``to_json``); an Arrow stage on the executors writes it through the Arrow
file-system layer, so local folders, HDFS and object stores all work.  A
retried task rewrites the same names, so retries are harmless.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sinks.paths import open_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _writer(root: str, keep: list[str]):
    def write_batches(batches):
        filesystem, base = open_folder(root)
        made = set()
        for batch in batches:
            sizes = []
            for rel, data in zip(batch.column("rel_path"), batch.column("data")):
                target, data = f"{base}/{rel.as_py()}", data.as_py()
                folder = target.rsplit("/", 1)[0]
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(len(data))
            columns = [batch.column(name) for name in ["rel_path", *keep]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sizes, pa.int64())], names=["rel_path", *keep, "bytes_written"]
            )

    return write_batches


def path_segment(col) -> "F.Column":
    """A value as one part of a path: as it is, or percent-encoded where a path can't hold it."""
    encoded = F.replace(F.url_encode(col), F.lit("+"), F.lit("%20"))
    dots = F.replace(col, F.lit("."), F.lit("%2E"))
    unfit = col.rlike(r"[/\\%:*?\"<>|#\x00-\x1F]")
    return F.when(col.rlike(r"^\.*$"), dots).when(unfit, encoded).otherwise(col)


def write_files(rows: DataFrame, root: str, keep: list[str] | None = None) -> DataFrame:
    """Write the bytes in column ``data`` of each row to ``<root>/<rel_path>``.

    Returns (rel_path, the columns to keep, bytes_written) per file, lazily: run
    an action on it.
    """
    keep = keep or []
    schema = T.StructType(
        [T.StructField("rel_path", T.StringType()), *(rows.schema[name] for name in keep),
         T.StructField("bytes_written", T.LongType())]
    )
    return rows.select("rel_path", *keep, "data").mapInArrow(_writer(root, keep), schema)


def write_text_files(rows: DataFrame, root: str, keep: list[str] | None = None) -> DataFrame:
    """Write column ``text`` of each row to ``<root>/<rel_path>`` as UTF-8."""
    return write_files(rows.withColumn("data", F.encode("text", "UTF-8")), root, keep)
