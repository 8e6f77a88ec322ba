"""Decode photos stored in binary columns.

Spark's image data source only reads individual files, which would mean listing and opening every
photo again after the bronze layer has written them to Parquet. ``PhotoDecoder.java`` exposes the
same JVM image readers as a UDF. It is compiled on first use by Spark's bundled Janino compiler, so
it needs no build step and no imaging library on the executors.
"""

import io
import threading
import zipfile
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.sql_text import quote_text
from claimflow.runtime import new_scratch_path
from claimflow.sources.filesystem import Storage

IMAGE_TYPE = "struct<format string, width int, height int, pixels binary>"

_UDF_NAME = "claimflow_decode_photo"
_UDF_CLASS_NAME = "PhotoDecoder"
_registration_lock = threading.Lock()


def decode_photo(spark: SparkSession, content: Column | str, size: int) -> Column:
    """Decode file bytes into an image struct, or null if they are not a complete JPEG or PNG.

    ``width`` and ``height`` are the original dimensions. ``pixels`` is a square center crop resized
    to ``size`` x ``size``, stored as row-major RGB with one byte per channel. Alpha is dropped.
    """
    with _registration_lock:
        if not spark.catalog.functionExists(_UDF_NAME):
            _register(spark)
    return F.call_function(_UDF_NAME, content, F.lit(size))


def _register(spark: SparkSession) -> None:
    """Compile the decoder, ship its JAR to executors via shared storage and register the UDF."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__)
        .joinpath(f"{_UDF_CLASS_NAME}.java")
        .read_text("utf-8")
    )
    jar = io.BytesIO()
    with zipfile.ZipFile(jar, "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    jar_path = f"{new_scratch_path(spark, 'photo-decoder')}.jar"
    Storage(spark, jar_path).create(jar_path, jar.getvalue())
    spark.sql(f"ADD JAR {quote_text(jar_path)}")

    decoder = (
        compiler.getClassLoader()
        .loadClass(f"{__package__}.{_UDF_CLASS_NAME}")
        .newInstance()
    )
    return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(IMAGE_TYPE)
    spark._jsparkSession.udf().register(_UDF_NAME, decoder, return_type)
