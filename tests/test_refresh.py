import pytest
from pyspark.sql import functions as F

from paylens.plans import refresh
from paylens.plans.features import MODEL_FEATURES
from paylens.sources.tables import read_table
from paylens.workspace import Workspace

COLUMNS = [
    "record_id", "physician_specialty", "covered_recipient_type", "associated_drug_or_biological_ndc_1",
    "recipient_state", "date_of_payment", "total_amount_of_payment_usdollars", "dispute_status_for_publication",
]


@pytest.fixture(scope="module")
def payments(spark, sf001):
    """Stored payments whose made-up dispute flag depends on the amount, so that a model can learn it."""
    general = read_table(spark, sf001, "general_payments").select(*COLUMNS)
    disputed = F.col("total_amount_of_payment_usdollars") > 100
    return general.withColumn("dispute_status_for_publication", F.when(disputed, "Yes").otherwise("No")).cache()


def rows(df):
    return {r["model"]: r for r in df.collect()}


def test_the_better_model_stays_in_use(spark, payments):
    ws = Workspace.fresh(spark)
    # The first model learns from flags that say the opposite.
    flag = F.col("dispute_status_for_publication")
    wrong = payments.withColumn("dispute_status_for_publication", F.when(flag == "No", "Yes").otherwise("No"))
    first = rows(refresh.refresh_dispute_model(ws, wrong))
    assert set(first) == {"retrained"} and first["retrained"]["kept"] and first["retrained"]["auroc"] > 0.7
    opposite = refresh.model_in_use(ws)[0]

    second = rows(refresh.refresh_dispute_model(ws, payments))
    assert second["saved"]["auroc"] < 0.3 and second["retrained"]["auroc"] > 0.7
    assert (second["saved"]["kept"], second["retrained"]["kept"]) == (False, True)
    assert second["saved"]["train_rows"] == first["retrained"]["train_rows"] == second["retrained"]["train_rows"]
    assert second["saved"]["test_rows"] == first["retrained"]["test_rows"]
    better = refresh.model_in_use(ws)[0]
    assert better != opposite

    # Trained on the same rows again, the new model is not better, so the saved one stays.
    third = rows(refresh.refresh_dispute_model(ws, payments))
    assert (third["saved"]["kept"], third["retrained"]["kept"]) == (True, False)
    assert refresh.model_in_use(ws)[0] == better
    log = ws.table(refresh.REFRESHES)
    assert sorted((r["refresh"], r["model"]) for r in log.collect()) == [
        (1, "retrained"), (2, "retrained"), (2, "saved"), (3, "retrained"), (3, "saved")
    ]


def test_one_class_keeps_the_saved_model(spark, payments):
    ws = Workspace.fresh(spark)
    same = payments.withColumn("dispute_status_for_publication", F.lit("No"))
    alone = rows(refresh.refresh_dispute_model(ws, same))
    assert alone["retrained"]["auroc"] is None and not alone["retrained"]["kept"] and refresh.model_in_use(ws) is None
    refresh.refresh_dispute_model(ws, payments)
    used = refresh.model_in_use(ws)[0]
    found = rows(refresh.refresh_dispute_model(ws, same))
    assert found["saved"]["kept"] and not found["retrained"]["kept"] and found["saved"]["auroc"] is None
    assert refresh.model_in_use(ws)[0] == used


def test_test_rows_depend_on_ids_alone(spark, payments):
    held = lambda df: {r[0] for r in refresh.assign_split(df, refresh.SPLIT_SEED, key="record_id").filter("split = 'test'").select("record_id").collect()}
    part = payments.filter("record_id < '5'")
    ids = {r[0] for r in part.select("record_id").collect()}
    assert held(part) == held(payments.repartition(7)) & ids
    assert len(MODEL_FEATURES) == 6
