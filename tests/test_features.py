from oracle import duck_rows
from paylens.plans import features


def py_poly31(s):
    if s is None:
        return 0
    h = 0
    for b in s.encode("utf-8"):
        h = (h * 31 + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def py_fnv(s):
    if s is None:
        return None
    h = 0xCBF29CE484222325
    for b in s.encode("utf-8"):
        h = ((h ^ b) * 0x100000001B3) & 0xFFFFFFFFFFFFFFFF
    return h - (1 << 64) if h >= (1 << 63) else h


def enc(h):
    return None if h is None else abs(float(h)) / 1e19


def test_clean_features_match_python(spark, odd):
    got = features.build_payment_features(spark, odd).collect()
    cols, rows = duck_rows(
        odd,
        "SELECT record_id, physician_profile_id, physician_specialty, covered_recipient_type,"
        " associated_drug_or_biological_ndc_1, dispute_status_for_publication, recipient_state,"
        " recipient_zip_code, date_of_payment, total_amount_of_payment_usdollars FROM general_payments",
    )
    assert len(got) == len(rows)
    expected = sorted(
        (
            r[0], enc(py_poly31(r[1])), enc(py_poly31(r[2])), enc(py_poly31(r[3])), enc(py_poly31(r[4])),
            0 if r[5] == "No" else 1, enc(py_poly31(r[6])),
            enc(py_poly31(None if r[7] is None else r[7][:5])), enc(py_poly31(None if r[8] is None else r[8][:2])),
            None if r[9] is None else int(r[9]),
        )
        for r in rows
    )
    assert sorted(tuple(r) for r in got) == expected


def test_code_book_and_collisions(spark, odd):
    book = features.feature_code_book(spark, odd).collect()
    assert book
    for r in book:
        assert r["hash32"] == py_poly31(r["value"])
        assert r["hash64"] == py_fnv(r["value"])
        assert r["enc32"] == enc(r["hash32"])
    _, ids = duck_rows(odd, "SELECT DISTINCT physician_profile_id FROM general_payments WHERE physician_profile_id IS NOT NULL")
    groups = {}
    for (i,) in ids:
        groups.setdefault(abs(py_poly31(i)), []).append(i)
    expected = {h: sorted(v, key=lambda s: s.encode()) for h, v in groups.items() if len(v) > 1}
    got = {r["abs_hash"]: list(r["ids"]) for r in features.hash_collisions(spark, odd).collect()}
    assert got == expected


def test_raw_and_fnv_builds(spark, sf0001):
    raw = features.build_payment_features_raw(spark, sf0001)
    orc = features.build_payment_features_orc(spark, sf0001)
    fnv = features.build_payment_features_64bit(spark, sf0001)
    _, lines = duck_rows(
        sf0001, "SELECT line_id, line FROM payment_file_lines WHERE regexp_full_match(file_name, 'OP_DTL_GNRL_P.*\\.csv')"
    )
    by_id = {}
    for lid, line in lines:
        f = line.split(",")
        get = lambda k: f[k - 1] if k <= len(f) else None
        by_id[lid] = (
            enc(py_poly31(get(6))),
            0 if get(47) == '"No"' else 1,
            enc(py_poly31(None if get(15) is None else get(15)[1:6])),
            enc(py_poly31(None if get(32) is None else get(32)[2:])),
            enc(py_fnv(None if get(32) is None else get(32)[:3])),
        )
    got = {r["line_id"]: (r["arzt"], r["strittig"], r["leistungsempfaenger_plz"], r["auszahlung_monat"]) for r in raw.collect()}
    assert got == {k: v[:4] for k, v in by_id.items()}
    assert orc.count() == len(by_id)
    assert orc.schema == raw.schema
    assert fnv.count() == len(by_id)
    for r in fnv.collect():
        assert r["pmtmonth"] == by_id[r["line_id"]][4]
