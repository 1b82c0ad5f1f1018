import shutil

import pytest

from oracle import assert_same
from paylens.streaming import ownership_alerts as alerts
from paylens.workspace import Workspace


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_sql(spark, odd, folder):
    data = odd.replace("odd", folder)
    assert_same(alerts.ownership_alerts(spark, data), data, alerts.OWNERSHIP_ALERTS_SQL)


def test_batches_restarts_and_late_copies_change_nothing(spark, sf001, tmp_path):
    data, landing = str(tmp_path), f"{tmp_path}/general_payments.parquet"
    shutil.copy(f"{sf001}/ownership_interests.parquet", data)
    general = spark.read.parquet(f"{sf001}/general_payments.parquet")
    expected = {tuple(r) for r in alerts.ownership_alerts(spark, sf001).collect()}
    ws = Workspace.fresh(spark)
    # Payments arrive in two deliveries, then all of them once more.
    for part in (*general.randomSplit([1.0, 1.0], 7), general):
        part.repartition(2).write.mode("append").parquet(landing)
        found = [tuple(r) for r in alerts.ownership_alerts(spark, data, ws, max_files_per_trigger=1).collect()]
        assert len(found) == len(set(found)) and set(found) <= expected
    assert set(found) == expected and expected
    # A batch that runs again replaces its alerts.
    alerts.write_alerts(ws, general, 0)
    spark.catalog.refreshTable(ws.qualified(alerts.ALERTS))
    again = ws.table(alerts.ALERTS).filter("batch_id = 0").select(alerts.ALERT_COLUMNS)
    assert {tuple(r) for r in again.collect()} == expected
