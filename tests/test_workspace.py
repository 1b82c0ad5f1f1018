from oracle import duck_rows
from paylens.plans import distributions, features, loading, quality
from paylens.workspace import Workspace, shared_folder


def test_workspace_lives_in_the_shared_folder(spark):
    ws = Workspace.fresh(spark)
    assert ws.root.startswith(shared_folder(spark))
    assert spark.catalog.databaseExists(ws.database)


def test_rewrites_replace_not_append(spark, sf0001):
    ws = Workspace.fresh(spark)
    first = features.build_payment_features(spark, sf0001, ws).count()
    assert features.build_payment_features(spark, sf0001, ws).count() == first
    orc = features.build_payment_features_orc(spark, sf0001, ws).count()
    assert features.build_payment_features_orc(spark, sf0001, ws).count() == orc
    rules = quality.validate_general_payments(spark, sf0001, ws).count()
    assert quality.validate_general_payments(spark, sf0001, ws).count() == rules
    loaded = {r["table_name"]: r["loaded"] for r in loading.load_release_clean(spark, sf0001, ws).collect()}
    again = {r["table_name"]: r["loaded"] for r in loading.load_release_clean(spark, sf0001, ws).collect()}
    assert loaded == again
    assert ws.table("general_payments_p").count() == loaded["general_payments"]


def test_histogram_counts_add_up(spark, odd):
    (n,), = duck_rows(
        odd,
        "SELECT COUNT(*) FROM general_payments WHERE trunc(total_amount_of_payment_usdollars) < 100",
    )[1]
    assert sum(r["n"] for r in distributions.amount_histogram(spark, odd).collect()) == n
    (m,), = duck_rows(
        odd,
        "SELECT COUNT(*) FROM general_payments WHERE trunc(total_amount_of_payment_usdollars) < 50",
    )[1]
    assert sum(r["n"] for r in distributions.amount_histogram_auto(spark, odd).collect()) == m
