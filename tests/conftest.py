import pytest
from hypothesis import HealthCheck, Phase, settings

from matchlake.session import build_session
from matchlake.storage.bronze import BronzeLake
from matchlake.storage.jdbc import JdbcWarehouse
from matchlake.storage.warehouse import ParquetWarehouse

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.sql.shuffle.partitions": "8",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(scratch_dir),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir} -XX:+UseParallelGC -Xms2g",
        # Simulate remote storage by mounting the local disk under a Hadoop-only URI scheme.
        "spark.hadoop.fs.viewfs.mounttable.store.link./tests": tmp_path_factory.getbasetemp().as_uri(),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def remote_path(tmp_path):
    """Return `tmp_path` as a ViewFs URI that only the Spark session can resolve."""
    return f"viewfs://store/tests/{tmp_path.name}"


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeLake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark, tmp_path):
    """Return a warehouse backed by an in-memory Derby database embedded in Spark's JVM. No port is opened."""
    return JdbcWarehouse(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", connections_per_table=2
    )


@pytest.fixture(params=["warehouse", "database"])
def any_warehouse(request):
    return request.getfixturevalue(request.param)
