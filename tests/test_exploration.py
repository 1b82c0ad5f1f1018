from paylens.plans import exploration


def test_explore_feature_table(spark, sf0001):
    rep = exploration.explore_feature_table(spark, sf0001).collect()
    sections = {r["section"] for r in rep}
    assert {"rows", "non_null", "nulls", "histogram"} <= sections
    total = [r["value"] for r in rep if r["section"] == "rows"][0]
    nulls = {r["item"]: r["value"] for r in rep if r["section"] == "nulls"}
    assert nulls["arzt"] == 0 and nulls["strittig"] == 0
    assert total > 0


def test_transposed_sample(spark, sf001):
    out = exploration.transposed_sample(spark, sf001).collect()
    assert out and len(out) % 9 == 0
    assert {r["column_name"] for r in out} >= {"arzt", "strittig", "auszahlung_euro"}


def test_interactive_dispute_model(spark, sf001):
    rep = exploration.interactive_dispute_model(spark, sf001).collect()
    got = {(r["section"], r["item"]): r["value"] for r in rep}
    assert got[("summary", "total")] == got[("summary", "undisputed")] + got[("summary", "disputed")]
    assert ("all_six", "auroc") in got
    disputed = exploration.summarize_disputes(exploration.read_table(spark, sf001, "general_payments")).first()["disputed"]
    assert got[("balanced", "1")] == disputed
    density = {(f"density_{r['strittig']}", f"{r['i']}:{r['j']}"): r["density"] for r in exploration.state_amount_density(spark, sf001).collect()}
    assert density and all(abs(got[k] - v) <= 1e-9 * max(abs(v), 1e-300) for k, v in density.items())
    assert sum(s == "example" for s, _ in got) == len(exploration.transposed_sample(spark, sf001).collect())
    curve = sorted((int(i.split(":")[0]), v) for (s, i), v in got.items() if s == "all_six_curve" and i.endswith("tpr"))
    if got[("all_six", "auroc")] is not None:
        fpr = dict((int(i.split(":")[0]), v) for (s, i), v in got.items() if s == "all_six_curve" and i.endswith("fpr"))
        area = sum((fpr[b] - fpr[a]) * (x + y) / 2 for (a, x), (b, y) in zip(curve, curve[1:]))
        assert abs(area - got[("all_six", "auroc")]) < 0.01
