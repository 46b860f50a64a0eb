"""Property tests: cell rules against plain Python versions of the same rules on
generated text, and table laws (conservation, idempotence, repartitioning)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reckon.functions import parse
from reckon.functions.names import is_junk
from reckon.functions.text import clean
from reckon.operators import aggregate as agg
from reckon.operators import keys, names, quality
from tests.frames import diff_tables

# Characters that exercise the rules: digits, signs, separators, Unicode spaces,
# CJK date markers, letters of the junk tokens and full-width digits.
ALPHABET = "0123456789.-+eE /年月日 \t\n　  NnAaulLT#s测试１２,¥x"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14))
WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
     "    　"
NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_strip(s):
    return None if s is None else s.strip(WS)


def py_number(s):
    if s is None or not NUM.fullmatch(s):
        return None
    v = float(s)
    return v if abs(v) != float("inf") else None


def py_month(s):
    t = py_strip(s)
    if t is None:
        return None
    t = t.replace("/", "-").replace("年", "-").replace("月", "")
    m = re.match(r"([0-9]{4})-([0-9]{1,2})(?![0-9])", t)
    if not m or not 1 <= int(m.group(2)) <= 12:
        return None
    return f"{m.group(1)}-{int(m.group(2)):02d}"


def py_day(s):
    t = py_strip(s)
    if not t:
        return None
    v = py_number(t)
    if v is not None and 20000 < v < 60000:
        return (dt.date(1899, 12, 30) + dt.timedelta(days=int(v))).isoformat()
    return t[:10]


def py_key(s):
    t = py_strip(s)
    if not t:
        return None
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", t):
        return t.split(".")[0].lstrip("0") or "0"
    return t


def py_junk(s):
    if s is None:
        return None
    t = py_strip(s)
    return (len(t) <= 1 or bool(re.fullmatch(r"[0-9]+(\.[0-9]+)?", t)) or t in ("-", "--", "null", "NULL", "N/A", "#N/A")
            or "测试" in t or "test" in t.lower())


RULES = [
    (clean, lambda s: py_strip(s) or None),
    (lambda c: parse.number_in_text(c), lambda s: None if s is None else py_number(py_strip(s.replace(",", "")))),
    (parse.month_of, py_month),
    (parse.day_of, py_day),
    (parse.ticket_key, py_key),
    (is_junk, py_junk),
]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(*[rule(F.col("v")).alias(f"r{i}") for i, (rule, _) in enumerate(RULES)]).collect()
    for v, row in zip(values, got):
        for i, (_, py) in enumerate(RULES):
            assert row[i] == py(v), (i, repr(v), row[i], py(v))


def test_results_do_not_depend_on_partitioning(spark, odd):
    d = spark.read.parquet(f"{odd}/pos_detail.parquet")
    shuffled = d.repartition(13, F.rand(seed=3))
    for op in (names.resolve_names, keys.key_cardinality, keys.duplicate_summary, agg.control_totals,
               names.name_review):
        assert diff_tables(op(shuffled).toPandas(), op(d).toPandas()) == []


def test_control_buckets_add_up_to_total(spark, odd):
    ct = agg.control_totals(spark.read.parquet(f"{odd}/pos_detail.parquet")).toPandas()
    parts = ct[ct.bucket != "total"][["rows", "qty", "gross", "net", "discount"]].sum()
    total = ct[ct.bucket == "total"].iloc[0]
    for c in ["rows", "qty", "gross", "net", "discount"]:
        assert abs(parts[c] - total[c]) < 1e-6


def test_clean_text_is_idempotent_and_keeps_rows(spark, odd):
    d = spark.read.parquet(f"{odd}/pos_detail.parquet")
    once = quality.clean_text(d)
    assert once.count() == d.count()
    assert diff_tables(quality.clean_text(once).toPandas(), once.toPandas()) == []


def test_dedup_law(spark, odd):
    d = spark.read.parquet(f"{odd}/pos_detail.parquet")
    out = agg.dedup_exact(d)
    inp = d.drop("source_file")
    assert out.exceptAll(inp).count() == 0
    assert out.count() == inp.distinct().count()
    removed = agg.dedup_removed(d).collect()[0]
    assert removed.rows_removed == inp.count() - out.count()


def test_aggregate_conserves_totals(spark, odd):
    from reckon.operators.mapping import load_mapping
    d = spark.read.parquet(f"{odd}/pos_detail.parquet")
    m = load_mapping(spark.read.parquet(f"{odd}/channel_map.parquet"))
    a = agg.aggregate_periods(d, m)
    got = a.agg(F.sum("detail_rows"), F.sum("net")).collect()[0]
    want = d.agg(F.count(F.lit(1)), F.sum(F.coalesce("net", F.lit(0.0)))).collect()[0]
    assert got[0] == want[0] and abs(got[1] - want[1]) < 1e-6
