"""Java UDFs that ship with this package as source and are compiled on first use."""

from __future__ import annotations

import logging
import os
import re
import shutil
import subprocess
import tempfile
import threading
import zipfile
from functools import cache
from pathlib import Path

import pyspark
from pyspark.sql import SparkSession

JAVA_FUNCTIONS_CONF_KEY = "spark.pricewright.javaFunctions"

_REGISTRATION_LOCK = threading.Lock()


def register_java_function(
    spark: SparkSession, class_name: str, returns: str = "binary"
) -> str | None:
    """Register a Java UDF with SQL return type ``returns``, if needed, and return its name.

    Returns None if ``JAVA_FUNCTIONS_CONF_KEY`` is set to false or the driver has no JDK. Executors
    do not need a JDK.
    """
    if spark.conf.get(JAVA_FUNCTIONS_CONF_KEY, "true").lower() == "false":
        return None
    udf_name = re.sub(r"\W", "_", class_name).lower()
    with _REGISTRATION_LOCK:
        if not spark.catalog.functionExists(udf_name):
            if (jar := _compiled()) is None:
                return None
            spark.sql(f'ADD JAR "{jar.as_uri()}"')
            spark.udf.registerJavaFunction(udf_name, class_name, returns)
    return udf_name


@cache
def _get_build_dir() -> tempfile.TemporaryDirectory:
    """Return the build directory, kept until exit since executors added later fetch its JARs."""
    return tempfile.TemporaryDirectory(prefix="pricewright-java-")


@cache
def _compiled() -> Path | None:
    """Compile the package's Java sources into one JAR and return its path, or None on failure.

    Spark already starts its JVMs with the ``jdk.incubator.vector`` module enabled.
    """
    sources = sorted(Path(__file__).parent.rglob("*.java"))
    classes_dir = Path(tempfile.mkdtemp(dir=_get_build_dir().name))
    classpath = Path(
        os.environ.get("SPARK_HOME") or Path(pyspark.__file__).parent, "jars", "*"
    )
    javac = (
        shutil.which("javac", path=Path(os.environ.get("JAVA_HOME", "/"), "bin"))
        or "javac"
    )
    options = (
        "-source 17 -target 17 -proc:none --add-modules jdk.incubator.vector".split()
    )
    command = [javac, *options, "-cp", classpath, "-d", classes_dir, *sources]
    try:
        subprocess.run(command, check=True, capture_output=True, text=True)
    except (OSError, subprocess.CalledProcessError) as error:
        reason = getattr(error, "stderr", error)
        logging.getLogger(__name__).warning(
            "going on more slowly without Java: %s", reason
        )
        return None
    jar = classes_dir / "pricewright.jar"
    with zipfile.ZipFile(jar, "w") as archive:
        for class_file in sorted(classes_dir.rglob("*.class")):
            archive.write(class_file, class_file.relative_to(classes_dir))
    return jar
