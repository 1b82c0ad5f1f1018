from collections import Counter


from oracle import assert_same, duck_rows
from paylens import layouts
from paylens.plans import loading
from paylens.workspace import Workspace


def split_csv(line):
    """Plain-Python reading of one line: quotes group commas, doubled quotes are literal, an open
    quote runs to the end of the line, empty values are None."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf) or None)
            k = line.find(",", j)
            if k == -1:
                return fields
            i = k + 1
        else:
            k = line.find(",", i)
            piece = line[i:] if k == -1 else line[i:k]
            fields.append(piece or None)
            if k == -1:
                return fields
            i = k + 1


def target_of(name):
    import fnmatch

    for t in layouts.PAYMENT_TABLES:
        if fnmatch.fnmatchcase(name, layouts.FILE_PATTERNS[t]):
            return t
    return None


def test_csv_fields_edge_cases(spark):
    from paylens.sources.release import csv_fields

    # Made-up lines covering quoting corner cases.
    lines = ['', 'a,', '"x, y",b,,"q""r"', '"open, rest', 'ab"c,d', '"",""""', ',"Hosp",5.00,"Yes"']
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [list(r[0]) for r in df.select(csv_fields("line")).collect()]
    assert got == [split_csv(l) for l in lines]


def test_route_release_files_matches_sql(spark, odd):
    assert_same(loading.route_release_files(spark, odd), odd, loading.ROUTE_RELEASE_FILES_SQL)


def test_load_release_raw_matches_sql(spark, odd):
    assert_same(loading.load_release_raw(spark, odd), odd, loading.LOAD_RELEASE_RAW_SQL)


def _expected(folder):
    _, rows = duck_rows(folder, "SELECT line_id, file_name, line_number, line FROM payment_file_lines")
    out = []
    for lid, name, num, line in rows:
        t = target_of(name)
        if t is None or num == 1:
            continue
        out.append((lid, name, num, t, split_csv(line)))
    return out


def test_quarantine_matches_plain_python_reader(spark, odd):
    expected = {
        (lid, name, num, len(f), layouts.field_count(t))
        for lid, name, num, t, f in _expected(odd)
        if len(f) != layouts.field_count(t)
    }
    got = {tuple(r) for r in loading.quarantine_malformed_lines(spark, odd).collect()}
    assert got == expected and expected


def test_load_release_clean_counts_and_tables(spark, odd):
    ws = Workspace.fresh(spark)
    counts = {r["table_name"]: (r["loaded"], r["rejected"]) for r in loading.load_release_clean(spark, odd, ws).collect()}
    exp = _expected(odd)
    for t in layouts.PAYMENT_TABLES:
        ok = [f for _, _, _, tt, f in exp if tt == t and len(f) == layouts.field_count(t)]
        bad = [f for _, _, _, tt, f in exp if tt == t and len(f) != layouts.field_count(t)]
        assert counts[t] == (len(ok), len(bad))
        columnar = ws.table(t + "_p")
        assert columnar.schema == layouts.schema(t)
        # The CSV text table reads back to the same rows as the Parquet copy.
        text_rows = Counter(tuple(r) for r in ws.table(t).collect())
        assert text_rows == Counter(tuple(r) for r in columnar.collect())
        got_ids = Counter(r["record_id"] for r in columnar.select("record_id").collect())
        pos = layouts.COLUMNS[t].index("record_id")
        assert got_ids == Counter(f[pos] for f in ok)


def test_release_to_reports(spark, sf001):
    ws = Workspace.fresh(spark)
    sizes = {r["report"]: r["rows"] for r in loading.release_to_reports(spark, sf001, ws).collect()}
    assert set(sizes) == set(loading.REPORTS)
    for name, n in sizes.items():
        assert 0 < n <= 50
        assert ws.table(name).count() == n
    # A rerun replaces earlier outputs.
    again = {r["report"]: r["rows"] for r in loading.release_to_reports(spark, sf001, ws).collect()}
    assert again == sizes


def test_quarantine_and_counts_match_sql(spark, odd):
    assert_same(loading.quarantine_malformed_lines(spark, odd), odd, loading.QUARANTINE_MALFORMED_LINES_SQL)
    assert_same(loading.load_release_clean(spark, odd), odd, loading.LOAD_RELEASE_CLEAN_SQL)


def test_release_folder_loads_like_its_lines(spark, odd, tmp_path):
    files = {}
    for name, line in duck_rows(odd, "SELECT file_name, line FROM payment_file_lines ORDER BY file_name, line_number")[1]:
        files.setdefault(name, []).append(line)
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    a, b = Workspace.fresh(spark), Workspace.fresh(spark)
    from_table, from_files = loading.load_release_clean(spark, odd, a), loading.load_release_folder(spark, str(tmp_path), b)
    assert Counter(from_table.collect()) == Counter(from_files.collect())
    for table in [t + "_p" for t in layouts.PAYMENT_TABLES]:
        assert Counter(a.table(table).collect()) == Counter(b.table(table).collect())
    rejected = [Counter(ws.table("quarantine").select("file_name", "line").collect()) for ws in (a, b)]
    assert rejected[0] == rejected[1] and rejected[0]


def test_lines_delivered_twice_are_rejected_twice(spark, tmp_path):
    # A made-up line with too few fields, stored twice under one id.
    name = "OP_DTL_GNRL_PGYR2017_P06292018.csv"
    rows = spark.createDataFrame([(1, name, 2, "a,b")] * 2, "line_id long, file_name string, line_number long, line string")
    rows.write.parquet(str(tmp_path / "payment_file_lines.parquet"))
    found = loading.quarantine_malformed_lines(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(1, name, 2, 2, 75)] * 2


def test_only_line_feeds_end_lines_and_headers_are_told_by_their_place(spark, tmp_path):
    # Made-up files: odd headers, a carriage return inside a value and at the end of a line, a second
    # header in the middle, empty lines, no final line feed.
    n = layouts.field_count(layouts.OWNERSHIP)
    row = lambda first, last="z": ",".join([first, *["x"] * (n - 2), last])
    header = row("Change_Type")
    files = {
        "OP_DTL_OWNRSHP_P1.csv": [row("not a usual header"), row("one"), row("two\rhalves"), header, ""],
        "OP_DTL_OWNRSHP_P2.csv": ["", row("three", "end\r"), "short"],
        "OP_DTL_OWNRSHP_P3.csv": [header],
        "OP_DTL_OWNRSHP_P4.csv": [],
        "op_dtl_ownrshp_p5.csv": [header, row("lower case name")],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n" * (name.endswith("P1.csv")))
    ws = Workspace.fresh(spark)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        counts = {tuple(r) for r in loading.load_release_folder(spark, str(tmp_path), ws).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert counts == {(layouts.OWNERSHIP, 4, 2), (layouts.GENERAL, 0, 0), (layouts.RESEARCH, 0, 0)}
    for name in (layouts.OWNERSHIP, layouts.OWNERSHIP + "_p"):
        stored = {(r[0], r[-1]) for r in ws.table(name).collect()}
        assert stored == {("one", "z"), ("two\rhalves", "z"), ("Change_Type", "z"), ("three", "end\r")}
    rejected = {(r["file_name"], r["line"]) for r in ws.table("quarantine").collect()}
    assert rejected == {("OP_DTL_OWNRSHP_P1.csv", ""), ("OP_DTL_OWNRSHP_P2.csv", "short")}
