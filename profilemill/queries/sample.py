"""Default parameters for the sample data, and temporary stores for trying out jobs."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from profilemill.operators.history import INSERTION_MONTH
from profilemill.session import work_folder
from profilemill.sources.stores import Stores
from profilemill.sources.warehouse import Warehouse

# The sample stores' encryption key, and a second key for rotation. Both are public: never use them for real data.
KEY = bytes.fromhex("000102030405060708090a0b0c0d0e0f")
NEXT_KEY = bytes.fromhex("101112131415161718191a1b1c1d1e1f")

MOST_FREQUENT_EMAIL = "front.desk@mailhaven.example"
START_OF_2024 = datetime(2024, 1, 1, tzinfo=UTC)
MARCH_2024 = datetime(2024, 3, 1, tzinfo=UTC)
APRIL_2024 = datetime(2024, 4, 1, tzinfo=UTC)
SEPTEMBER_2024 = datetime(2024, 9, 1, tzinfo=UTC)
END_OF_2024 = date(2024, 12, 31)
REPORT_YEAR = 2025
PERIOD = INSERTION_MONTH
PURPOSES = {
    "topic": "Carrying new profiles from the producer to the stores",
    "archive": "Loading the stores again after a loss",
    "history": "Keeping each person's profile and its earlier versions",
    "analytics": "Statistics on age, registration and nationality",
}


def create_temp_stores(spark: SparkSession, in_catalog: bool = False) -> Stores:
    """Create empty stores in a new work directory. With ``in_catalog``, the directory name is their namespace."""
    root = work_folder(spark, "profiles")
    return Stores(spark, root, root.rpartition("/")[2] if in_catalog else None)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create empty catalog tables in a new work directory, using the directory name as their namespace."""
    root = work_folder(spark, "warehouse")
    warehouse = Warehouse(spark, root.rpartition("/")[2], root, PERIOD)
    warehouse.ensure_tables()
    return warehouse
