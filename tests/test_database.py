"""Test published tables, stored views, SQL rules and the end-to-end orders-to-reports pipeline."""

import csv
import multiprocessing
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnledger import Tables, build_session
from churnledger.functions.scores import Scorecard
from churnledger.operators.stored_views import VIEW_DEFINITIONS
from churnledger.operators.views import register_views
from churnledger.plans import book, database, report_pack, reports, risk, service, views
from churnledger.sources import catalog
from churnledger.sources.schemas import CORE_SCHEMAS, find_schema_mismatches
from churnledger.sources.store import Store
from tests.datasets import PRICE_RULES, SMALL_DATASET
from tests.support import assert_rows, collect_sorted_rows, write_tables


@pytest.mark.parametrize(
    "job, view",
    [
        (views.create_and_export_views, "v_customer_base"),
        (views.publish_database_views, "subscription_core.v_customer_base"),
    ],
)
def test_views_are_as_of_today_by_default(spark, tmp_path, job, view):
    tickets = [
        (age, 1, date.today() - timedelta(age), None, None, None) for age in (58, 62)
    ]
    job(spark, write_tables(tmp_path, **SMALL_DATASET | {"support_tickets": tickets}))
    assert spark.sql(f"SELECT sum(tickets_60d) FROM {view}").first()[0] == 1


def test_built_book_is_queryable_and_usable_by_downstream_jobs(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        signups="1,2025-11-01,Madrid,,Web,24,30.00,1,2.5\n2,2025-10-02,Mars,,Web,2,30.00,1,",
        addon_orders="1,1,Indoor Camera,\n2,1,Moat,\n3,9,Indoor Camera,",
        cancellation_requests="1,2,0.5,",
        price_rules=PRICE_RULES,
    )
    output_dir = str(tmp_path / "book")
    first_run_df, metrics_df = (
        book.build_and_report_book(
            spark, input_dir, output_dir=output_dir, database="whole"
        )
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run_df) == collect_sorted_rows(metrics_df)
    expected = """
        churn_driver_matrix,0|1|0–2,churn_rate_pct,0
        churn_driver_matrix,0|0|6+,churn_rate_pct,100
        monthly_revenue,2025-10,monthly_revenue,
        monthly_revenue,2025-11,monthly_revenue,36.99
        monthly_revenue,2025-12,monthly_revenue,73.98
        kpi_snapshot,all,total_revenue,110.97
    """
    measure_filter = "measure LIKE '%revenue' OR report_name LIKE '%matrix' AND measure <> 'customers'"
    assert_rows(metrics_df.where(measure_filter), expected)
    assert all(name in Store(spark, output_dir) for name in report_pack.REPORT_SPECS)

    reader_session = spark.newSession()
    assert not any(
        find_schema_mismatches(
            reader_session.table(f"whole.{name}"), CORE_SCHEMAS[name]
        )
        for name in CORE_SCHEMAS
    )
    assert [
        reader_session.table(f"whole.{name}").count() for name in VIEW_DEFINITIONS
    ] == [2, 5, 2, 3]
    customer_base_df = reader_session.sql(
        "SELECT monthly_fee, cancellation_date FROM whole.v_customer_base"
    )
    assert_rows(customer_base_df, "32.00,\n,2025-11-16")

    assert_rows(reports.kpi_snapshot(spark, output_dir), "2,50,2,0,50,110.97")
    assert report_pack.run_report_pack(spark, output_dir).count() == len(
        report_pack.REPORT_SPECS
    )
    assert (
        service.ticket_propensity(spark, output_dir)
        .where("ticket_prob IS NULL")
        .count()
        == 2
    )


def test_publish_is_atomic_and_visible_to_session_with_default_caching(
    spark, monkeypatch
):
    reader_session = spark.newSession()
    store = Store(spark)
    assert (
        int(reader_session.conf.get("spark.sql.filesourceTableRelationCacheSize")) > 0
    )

    def publish(num_rows, **columns):
        df = spark.range(num_rows).withColumns(columns)
        catalog.publish(store, {"a": df, "b": df}, "switched")

    def get_row_counts():
        return [
            reader_session.sql(f"SELECT count(*) FROM switched.{name}").first()[0]
            for name in "ab"
        ]

    def fail_after_first_view(*args, original_define_view=catalog.define_view):
        original_define_view(*args)
        raise RuntimeError("stopped")

    publish(3)
    assert get_row_counts() == [3, 3]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(catalog, "define_view", fail_after_first_view)
        publish(5)
    assert get_row_counts() == [5, 5]
    assert sorted(reader_session.table("switched.a").inputFiles()) == sorted(
        store.read("a").inputFiles()
    )
    publish(1, extra=F.lit("new"))
    assert collect_sorted_rows(reader_session.table("switched.b")) == [(0, "new")]


def count_in_a_new_process(data_dir, warehouse_dir):
    with build_session("local[1]", {"spark.sql.warehouse.dir": warehouse_dir}) as spark:
        database.reopen_database(spark, data_dir, "later")
        return spark.sql("SELECT count(*) FROM later.v_customer_base").first()[0]


def test_tables_and_views_are_saved_as_single_files(spark, awkward_data, tmp_path):
    (tmp_path / "v_monthly_kpis.csv").write_text("older")
    database.reopen_published_database(spark, awkward_data, output_dir=str(tmp_path))
    assert (
        (tmp_path / "v_monthly_kpis.csv")
        .read_bytes()
        .startswith(b"year_month,revenue_paid,")
    )

    tables = database.reopen_database(spark, str(tmp_path), "reopened_book")
    database.save_as_csv(spark, "reopened_book", "support_tickets", str(tmp_path))
    with open(tmp_path / "support_tickets.csv", encoding="utf-8", newline="") as file:
        assert file.read(1) == chr(0xFEFF)
        header, *rows = csv.reader(file)
    tickets = tables.support_tickets.collect()
    expected = [(str(row.ticket_id), row.issue_type or "") for row in tickets]
    assert header == CORE_SCHEMAS["support_tickets"].names
    assert sorted((row[0], row[3]) for row in rows) == sorted(expected)


def test_sql_rules_match_operators_and_update_on_republish(
    spark, awkward_data, tmp_path
):
    database.publish_sql_rules(spark, awkward_data, database="rules")
    reader_session = spark.newSession()
    tables = Tables.from_folder(spark, awkward_data)
    expected_df = (
        risk.churn_risk_score(spark, awkward_data)
        .join(service.ticket_propensity(spark, awkward_data), "customer_id")
        .join(tables.installations, ["customer_id", "installation_id"])
    )
    reader_session.createDataFrame(expected_df.toArrow()).createTempView("scored")
    score_rows = reader_session.sql("""SELECT churn_prob, ticket_prob,
        rules.churn_prob(installation_delay_days, tickets_first_60d, has_upsell = 1),
        rules.ticket_prob(installation_delay_days, first_time_success_flag)
        FROM scored""").collect()
    assert [row[:2] for row in score_rows] == [row[2:] for row in score_rows] != []
    reader_session.sql("USE rules")
    charge_dates_sql = (
        "charge_dates(DATE '2025-03-01', DATE '2025-04-30', DATE '2025-12-31')"
    )
    assert_rows(
        reader_session.sql(f"SELECT * FROM {charge_dates_sql}"),
        "2025-03-01\n2025-03-31\n2025-04-30",
    )

    fee_and_churn_sql = (
        "SELECT rules.monthly_fee(30, 'Madrid', 'Web'), rules.churn_prob(0, 0, true)"
    )
    assert tuple(reader_session.sql(fee_and_churn_sql).first()) == (
        Decimal("32.00"),
        0.109097,
    )
    higher_prices_dir = write_tables(
        tmp_path, price_rules="Madrid,region,5.00\nWeb,channel,1.00"
    )
    database.publish_sql_rules(
        spark, higher_prices_dir, database="rules", card=Scorecard(intercept=0)
    )
    assert tuple(reader_session.sql(fee_and_churn_sql).first()) == (
        Decimal("36.00"),
        0.5,
    )
