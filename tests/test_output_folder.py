"""Jobs that write tables find a shared folder on a cluster that sets no warehouse folder."""

import importlib
import os

import pytest

from strata.session import checkpoint_dir, default_output_root


class Placed(Exception):
    """Ends a job as soon as it has chosen where its tables go."""


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as it looks on a cluster whose warehouse folder is Spark's default."""
    get = type(spark.conf).get
    unset = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, *default: unset.get(key) or get(self, key, *default))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://head:7077")
    return spark


def test_a_warehouse_that_is_set_is_used(spark):
    assert default_output_root(spark) == spark.conf.get("spark.sql.warehouse.dir")


def test_the_default_warehouse_is_known_from_another_folder(cluster, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    assert default_output_root(cluster) == checkpoint_dir(cluster)


WRITING_JOBS = [
    "plans.library.run_alert_on_bad_returns",
    "plans.library.run_books_snapshot",
    "plans.library.run_delete_loans_with_audit",
    "plans.messages.run_decode_trigger_messages",
    "plans.skills.run_hr_skill_tables",
    "plans.staff.run_land_staff_strings",
    "plans.library.run_library_build",
    "plans.listings.run_listing_scrape_load",
    "plans.ingestion.run_load_with_lineage",
    "plans.library.run_mart_book_usage",
    "plans.library.run_mart_dim_books",
    "plans.library.run_mart_fact_loans",
    "plans.ingestion.run_monitoring_tables_append",
    "streaming.ingestion.run_message_triggered_ingestion",
    "plans.order_state.run_order_incremental_merge",
    "plans.posting.run_product_sales_posting",
    "plans.star.run_star_load_incremental",
    "plans.activity.run_rolling_active_customers",
    "plans.star.run_star_schema_load",
    "streaming.star_load.run_stream_star_load",
    "plans.library.run_users_snapshot",
]
