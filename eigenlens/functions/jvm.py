"""Helpers for calling the package's Java UDFs, which process file bytes without copying them to Python.

The UDFs are compiled on first use by Janino, which ships with Spark, so there is no build step or JAR to install.
"""

import io
import zipfile
from functools import lru_cache
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage


@lru_cache(maxsize=16)
def _compile_and_distribute(context: SparkContext, name: str):
    """Compile the Java class ``name``, distribute it to the executors as a JAR, and return the loaded class."""
    spark = SparkSession.active()
    qualified_name = f"eigenlens.{name}"
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath(f"{name}.java").read_text())
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        jar.writestr(f"eigenlens/{name}.class", compiler.getBytecodes()[qualified_name])
    jar_path = storage.qualify_path(
        spark, f"{storage.create_scratch_dir(spark)}/eigenlens-{name}.jar"
    )
    storage.write_bytes(spark, jar_path, jar_buffer.getvalue())
    context._jsc.addJar(jar_path)
    return compiler.getClassLoader().loadClass(qualified_name)


def call_java_udf(
    spark: SparkSession, name: str, return_type: str, *cols: Column
) -> Column:
    """Call the UDF in ``<name>.java``. A ``Configurable`` UDF receives the session's Hadoop configuration."""
    udf_name, jvm = f"eigenlens_{name}", spark._jvm
    if not spark.catalog.functionExists(udf_name):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        java_udf = jvm.org.apache.hadoop.util.ReflectionUtils.newInstance(
            _compile_and_distribute(spark.sparkContext, name), hadoop_conf
        )
        data_type = jvm.org.apache.spark.sql.types.DataType.fromDDL(return_type)
        spark._jsparkSession.udf().register(udf_name, java_udf, data_type)
    return F.call_udf(udf_name, *cols)
