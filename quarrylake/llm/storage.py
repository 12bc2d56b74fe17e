"""Tables of a corpus folder, scratch tables in the shared folder, and boxed rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.session import shared_checkpoint_dir


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{shared_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there.

    Later reads neither repeat the work above nor depend on an executor that may be lost.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def boxed(df: DataFrame, **named: Column) -> DataFrame:
    """All columns of ``df`` in one struct ``row`` beside ``named`` working columns.

    Working names then never clash with the caller's columns.
    """
    return df.select(F.struct(*[F.col(quoted(c)) for c in df.columns]).alias("row"),
                     *[c.alias(n) for n, c in named.items()])


def unboxed(df: DataFrame, **results: Column) -> DataFrame:
    """The caller's columns again, then ``results``; a result replaces a column of its name."""
    taken = {n.lower() for n in results}
    fields = [f.name for f in df.schema["row"].dataType.fields if f.name.lower() not in taken]
    return df.select(*[F.col("row")[f].alias(f) for f in fields],
                     *[c.alias(n) for n, c in results.items()])
