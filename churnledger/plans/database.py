"""Jobs that publish tables and SQL business rules for use across Spark sessions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import cast_decimals_to_double
from churnledger.functions.scores import DEFAULT_SCORECARD, Scorecard
from churnledger.operators import audit
from churnledger.operators.series import union_by_name
from churnledger.operators.skew import lookup
from churnledger.operators.stored_rules import create_rule_functions
from churnledger.operators.stored_views import VIEW_DEFINITIONS, create_views
from churnledger.sources.catalog import (
    CORE_DATABASE,
    is_published,
    publish,
    register_tables,
)
from churnledger.sources.csv_files import write_single_csv
from churnledger.sources.schemas import CORE_SCHEMAS
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables, load_validated_core_tables
from churnledger.sources.workspace import new_intermediate_path, materialize


def reopen_database(
    spark: SparkSession, store_dir: str, database: str, as_of: date | None = None
) -> Tables:
    """Register the latest published tables in `store_dir` as a database with the four views.

    This is idempotent, copies no data, and needs no server or existing catalog. Without `as_of`,
    the views use the current date at query time.
    """
    store = Store(spark, store_dir)
    if not is_published(store):
        raise FileNotFoundError(
            f"{store_dir} holds no completed publication of the core tables"
        )
    tables = register_tables(store, store.progress["published"], database)
    create_views(spark, database, as_of)
    return tables


def save_as_csv(spark: SparkSession, database: str, name: str, output_dir: str) -> str:
    """Export a table or view to the single file `output_dir/<name>.csv` and return its path.

    Tables include a byte order mark for spreadsheets. Views omit it because they feed dashboards.
    """
    df = spark.table(f"{database}.{name}")
    return write_single_csv(
        df, output_dir, name, byte_order_mark=name not in VIEW_DEFINITIONS
    )


def reopen_published_database(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str = "reopened_book",
    as_of: date = rules.WINDOW_END,
) -> DataFrame:
    """Publish the core tables to a directory and verify that a new session can open them.

    The new session exports `v_monthly_kpis.csv` to that directory. Returns the size of each table
    and view as read by that session.
    """
    store = Store(spark, output_dir)
    new_session = spark.newSession()
    store.commit(
        load_validated_core_tables(spark, data_dir), published=list(CORE_SCHEMAS)
    )
    reopen_database(new_session, store.root, database, as_of)
    save_as_csv(new_session, database, "v_monthly_kpis", store.root)
    sizes = union_by_name(
        audit.object_size(new_session.table(f"{database}.{name}")).select(
            F.lit(name).alias("object_name"),
            F.lit(object_type).alias("object_type"),
            "*",
        )
        for object_type, names in (("table", CORE_SCHEMAS), ("view", VIEW_DEFINITIONS))
        for name in names
    )
    return spark.createDataFrame(sizes.toArrow())


def publish_sql_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str = CORE_DATABASE,
    card: Scorecard = DEFAULT_SCORECARD,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Register the pricing, installation, scoring and billing rules as SQL functions in `database`.

    Returns the results of calling them on each signup from a new session, assuming a successful
    first visit, no tickets, no add-on and no cancellation.
    """
    prices = Tables.from_folder(spark, data_dir).price_rules
    publish(Store(spark, output_dir), {"price_rules": prices}, database)
    create_rule_functions(spark, database, card)

    quotes = _call_rule_functions(
        Tables.from_folder(spark.newSession(), data_dir), database, window_end
    )
    quotes.write.parquet(path := new_intermediate_path(spark))
    return cast_decimals_to_double(spark.read.schema(quotes.schema).parquet(path))


def _call_rule_functions(tables: Tables, database: str, window_end: date) -> DataFrame:
    spark = tables.signups.sparkSession
    spark.catalog.setCurrentDatabase(database)
    tables.signups.createTempView("signups")
    scores = spark.sql("""
        SELECT customer_id, signup_date, monthly_fee, delay AS installation_delay_days,
            success_prob(delay) AS success_prob,
            ticket_prob(delay, true) AS ticket_prob,
            churn_prob(delay, 0, false) AS churn_prob
        FROM (
            SELECT *, monthly_fee(base_fee, region, acquisition_channel) AS monthly_fee,
                installation_delay(raw_delay_days) AS delay
            FROM (SELECT DISTINCT * FROM signups)
        )""")
    charge_summary = spark.sql(f"""
        SELECT signup_date, count(*) AS charges, max(charge_date) AS last_charge_date
        FROM (SELECT DISTINCT signup_date FROM signups),
            LATERAL charge_dates(signup_date, NULL, DATE '{window_end}')
        GROUP BY signup_date""")
    quotes = lookup(
        scores, materialize(charge_summary), on=["signup_date"], sampled=tables.signups
    )
    return quotes.drop("signup_date").fillna({"charges": 0})
