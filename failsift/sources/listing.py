"""Distributed recursive file listing on any file system that Spark supports.

Spark's readers skip hidden and empty files, and Python workers cannot use the Hadoop FileSystem
API. The tasks therefore run a small Java class, compiled with Spark's bundled Janino compiler.
"""

import functools
import io
import zipfile

from py4j.java_gateway import JavaGateway, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, split

from failsift.operators.partitions import shuffle_partitions
from failsift.sources.workspace import materialize

_LISTER = "failsift.Lister"
_LISTER_SOURCE = """
package failsift;

import java.net.URI;
import java.util.*;
import org.apache.hadoop.fs.*;
import org.apache.spark.api.java.function.FlatMapFunction;
import org.apache.spark.util.SerializableConfiguration;

public class Lister implements FlatMapFunction {
    private SerializableConfiguration settings;
    private boolean isPattern;

    public void configure(SerializableConfiguration settings, boolean isPattern) {
        this.settings = settings;
        this.isPattern = isPattern;
    }

    public Iterator call(Object location) throws Exception {
        Path path = isPattern ? new Path((String) location) : new Path(new URI((String) location));
        FileSystem system = path.getFileSystem(settings.value());
        FileStatus[] found = isPattern ? system.globStatus(path) : system.listStatus(path);
        List entries = new ArrayList();
        for (int i = 0; found != null && i < found.length; i++) {
            long size = found[i].isDirectory() ? -1L : found[i].getLen();
            entries.add(size + " " + found[i].getPath().toUri());
        }
        return entries.iterator();
    }
}
"""


def list_tree(spark: SparkSession, pattern: str, enter: Column) -> DataFrame:
    """Return the ``path`` (a URI) and ``size`` of every entry at or below a glob pattern.

    Directories have a null size. Those matching the pattern are always listed; subdirectories are
    traversed only where ``enter`` is true. Each level's directories are repartitioned across tasks
    and their entries materialized, so the listing is never collected on a single node.
    """
    is_dir = col("size").isNull()
    listing = _list_entries(
        spark.range(1, numPartitions=1).select(lit(pattern)), is_pattern=True
    )
    dirs = listing.filter(is_dir)
    while dir_count := dirs.count():
        dir_paths = dirs.select("path").repartition(
            min(dir_count, shuffle_partitions(dirs))
        )
        children = _list_entries(dir_paths, is_pattern=False)
        listing = listing.union(children)
        dirs = children.filter(is_dir & enter)
    return listing


def _list_entries(paths: DataFrame, is_pattern: bool) -> DataFrame:
    """List the matches of each glob pattern, or the contents of each directory."""
    spark = paths.sparkSession
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    lines = getattr(paths._jdf, "as")(encoder).flatMap(
        _create_lister(spark, is_pattern), encoder
    )
    fields = split("value", " ", 2)
    size = nullif(fields[0].cast("bigint"), lit(-1)).alias("size")
    return materialize(
        DataFrame(lines.toDF(), spark).select(fields[1].alias("path"), size)
    )


def _create_lister(spark: SparkSession, is_pattern: bool) -> JavaObject:
    """Create a lister with the session's Hadoop configuration. Re-adding its JAR is a no-op."""
    java_session = spark._jsparkSession
    lister_class, jar = _compile_lister(spark.sparkContext._gateway)
    java_session.addArtifact(jar, "failsift-lister.jar")
    serializable_conf = spark._jvm.org.apache.spark.util.SerializableConfiguration
    lister = lister_class.newInstance()
    lister.configure(
        serializable_conf(java_session.sessionState().newHadoopConf()), is_pattern
    )
    return lister


@functools.cache
def _compile_lister(gateway: JavaGateway) -> tuple[JavaObject, bytes]:
    """Compile the lister and return its class and a JAR to distribute to the executors."""
    compiler = gateway.jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(_LISTER_SOURCE)
    jar = io.BytesIO()
    with zipfile.ZipFile(jar, "w") as archive:
        archive.writestr(
            f"{_LISTER.replace('.', '/')}.class", compiler.getBytecodes()[_LISTER]
        )
    return compiler.getClassLoader().loadClass(_LISTER), jar.getvalue()
