"""Compile and load the training code that runs in the executor JVMs, from the sources in ``java``.

The sources are compiled once per application with Janino, the Java compiler bundled with Spark, so nothing needs
to be installed. Janino does not support lambdas or generic type inference, so the sources avoid both.
"""

from __future__ import annotations

import tempfile
import zipfile
from functools import lru_cache
from importlib.resources import files
from pathlib import Path
from threading import Lock

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext, SparkFiles

JVM_CONFIG_KEY = "spark.lagwise.trainInJvm"

_VECTOR_MODULE = "jdk.incubator.vector"
_BUILD_LOCK = Lock()


def is_enabled(context: SparkContext) -> bool:
    """Return whether JVM training is enabled. Applications not allowed to add jars should disable it at startup."""
    return context.getConf().get(JVM_CONFIG_KEY, "true").lower() != "false"


def new_java_object(context: SparkContext, class_name: str) -> JavaObject:
    """Instantiate one of the library's Java classes."""
    with _BUILD_LOCK:
        return (
            _build_class_loader(context)
            .loadClass(f"lagwise.{class_name}")
            .newInstance()
        )


@lru_cache(maxsize=1)
def _build_class_loader(context: SparkContext) -> JavaObject:
    """Build the jar, distribute it to the executors and return a driver-side class loader for it.

    Spark deletes the jar's directory when the application ends.
    """
    jvm = context._jvm
    jar_path = Path(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()))
    jar_path /= f"lagwise-{jar_path.name}.jar"
    resources = jvm.org.codehaus.commons.compiler.util.resource
    classes = jvm.java.util.HashMap()
    has_vector_api = (
        jvm.java.lang.ModuleLayer.boot().findModule(_VECTOR_MODULE).isPresent()
    )
    sources = [
        resources.StringResource(*source)
        for source in _read_java_sources(has_vector_api).items()
    ]
    compiler = jvm.org.codehaus.janino.Compiler()
    spark_class_loader = context._jsc.getClass().getClassLoader()
    compiler.setIClassLoader(
        jvm.org.codehaus.janino.ClassLoaderIClassLoader(spark_class_loader)
    )
    compiler.setClassFileCreator(resources.MapResourceCreator(classes))
    compiler.compile(_to_java_array(context, resources.Resource, sources))
    with zipfile.ZipFile(jar_path, "w") as archive:
        for name, bytecode in classes.items():
            archive.writestr(name, bytecode)
    context._jsc.addJar(jar_path.as_uri())
    net = jvm.java.net
    return net.URLClassLoader(
        _to_java_array(context, net.URL, [net.URL(jar_path.as_uri())]),
        spark_class_loader,
    )


def _read_java_sources(has_vector_api: bool) -> dict[str, str]:
    """Return the Java sources by file name, skipping any that need the JDK Vector API if it is unavailable."""
    sources = {
        path.name: path.read_text() for path in (files(__package__) / "java").iterdir()
    }
    return {
        name: text
        for name, text in sources.items()
        if has_vector_api or _VECTOR_MODULE not in text
    }


def _to_java_array(
    context: SparkContext, element_class: JavaClass, items: list
) -> JavaObject:
    array = context._gateway.new_array(element_class, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array
