"""Test loading JDBC drivers outside Spark's own classpath, such as those added by ``--jars`` or ``--packages``."""

import uuid
import zipfile

import pytest

from tickloom import schemas
from tickloom.jobs.analytics import ServingTables, create_tables
from tickloom.sources.serving import Database

# Stub JDBC driver that accepts a custom URL prefix and delegates to embedded Derby.
STUB_SOURCE = """
import java.sql.*;
public class NAME implements Driver {
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:derbyNAME:"); }
    public Connection connect(String url, java.util.Properties info) throws SQLException {
        return acceptsURL(url) ? DriverManager.getConnection(url.replaceFirst("NAME", ""), info) : null;
    }
    public DriverPropertyInfo[] getPropertyInfo(String url, java.util.Properties info) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""


@pytest.fixture
def stub_driver(spark, tmp_path):
    """Yield a new driver's class name. Like jars added by Spark, its jar is visible only to the context class loader."""
    class_name = f"Stub{uuid.uuid4().hex}"
    jvm = spark._jvm
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(STUB_SOURCE.replace("NAME", class_name))
    with zipfile.ZipFile(tmp_path / "stub.jar", "w") as jar:
        jar.writestr(f"{class_name}.class", bytes(compiler.getBytecodes()[class_name]))
        jar.writestr("META-INF/services/java.sql.Driver", class_name)

    thread = jvm.java.lang.Thread.currentThread()
    urls = spark.sparkContext._gateway.new_array(jvm.java.net.URL, 1)
    urls[0], original_loader = (
        jvm.java.net.URL((tmp_path / "stub.jar").as_uri()),
        thread.getContextClassLoader(),
    )
    thread.setContextClassLoader(jvm.java.net.URLClassLoader(urls, original_loader))
    yield class_name
    thread.setContextClassLoader(original_loader)


@pytest.mark.parametrize(
    "is_named", [True, False], ids=["named in the properties", "found by its address"]
)
def test_creates_tables_with_driver_from_added_jar(spark, stub_driver, is_named):
    url = f"jdbc:derby{stub_driver}:memory:{stub_driver};create=true"
    database = Database(spark, url, {"driver": stub_driver} if is_named else {})
    create_tables(database)
    assert database.describe(ServingTables.gainers) == (schemas.LEADERBOARD_SCHEMA, 0)


def test_missing_driver_raises_descriptive_error(spark):
    with pytest.raises(LookupError, match="No JDBC driver for madeup"):
        create_tables(Database(spark, "jdbc:madeup://nowhere"))
