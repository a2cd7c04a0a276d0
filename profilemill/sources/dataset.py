"""Read a data directory of up to six Parquet tables with fixed names, each a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from profilemill.schemas import ANALYTICS, ARCHIVE, HISTORY, MESSAGE, RESPONSE, TICKET
from profilemill.session import configure
from profilemill.sources.connectors import Connector
from profilemill.sources.topics import stream_parquet

TABLES = {
    "api_responses": RESPONSE,
    "profile_messages": MESSAGE,
    "raw_profiles": ARCHIVE,
    "profile_history": HISTORY,
    "profile_analytics": ANALYTICS,
    "subject_requests": TICKET,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_connector(spark: SparkSession, data_dir: str, name: str) -> Connector:
    connector = Connector("parquet", {"path": table_path(data_dir, name)})
    if not connector.exists(spark):
        raise FileNotFoundError(f"there is nothing at {connector.path}")
    return connector


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = configure(spark).read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return df if df.columns == TABLES[name].names else df.select(TABLES[name].names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])
