"""Dashboard and reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from profilemill.operators import people, reports
from profilemill.plans import dashboard
from profilemill.queries import sample
from profilemill.session import work_folder
from profilemill.sources.connectors import scan_analytics
from profilemill.sources.dataset import read_table, table_connector
from profilemill.sources.tables import write_report


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the age, registration and nationality chart series and return their union."""
    documents = scan_analytics(
        spark, table_connector(spark, data_dir, "profile_analytics")
    )
    return dashboard.chart_series(
        dashboard.refresh_dashboard(documents, work_folder(spark, "dashboard"))
    )


def users_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analytics documents per nationality, with share of total and rank."""
    return reports.rank_nationalities(
        reports.users_by_nationality(_read_analytics(spark, data_dir))
    ).drop("total_age")


def age_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age distribution for each gender."""
    return reports.age_by_gender(_read_analytics(spark, data_dir))


def registration_age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint distribution of registration date and age, binned by month."""
    return reports.registration_age_density(_read_analytics(spark, data_dir))


def age_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and range of ages, overall and per nationality."""
    return reports.age_statistics(_read_analytics(spark, data_dir))


def birth_date_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by birth year, month and day for drill-down reports."""
    return reports.birth_date_hierarchy(_read_analytics(spark, data_dir))


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cube of counts and mean ages over nationality, gender and age band."""
    return write_report(
        reports.demographic_cube(_read_analytics(spark, data_dir)),
        work_folder(spark, "demographic_cube"),
    )


def users_by_email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived records and distinct email addresses per domain."""
    return people.users_by_email_domain(read_table(spark, data_dir, "raw_profiles"))


def top_email_domains(
    spark: SparkSession, data_dir: str, key: bytes = sample.KEY
) -> DataFrame:
    """Return the top three email domains per nationality among current profiles."""
    return people.top_email_domains(read_table(spark, data_dir, "profile_history"), key)


def people_by_nationality(
    spark: SparkSession, data_dir: str, as_of_year: int = sample.REPORT_YEAR
) -> DataFrame:
    """Count distinct people per nationality and measure how much repeated versions inflate the document count."""
    return people.people_by_nationality(
        read_table(spark, data_dir, "profile_history"), as_of_year
    )


def registration_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly user growth for each nationality."""
    return people.registration_growth(read_table(spark, data_dir, "profile_history"))


def _read_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_analytics")
