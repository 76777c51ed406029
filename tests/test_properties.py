import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import raw_line, raw_sales
from tillwise.operators import cleaning, reports
from tillwise.plans import star

WS = " \t\n\r\f\v"


def _text(v):
    if v is None:
        return None
    t = v.strip(WS)
    return t or None


def _bigint(v):
    t = _text(v)
    if t is None or not re.fullmatch(r"-?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**63) <= n < 2**63 else None


def _int(v):
    n = _bigint(v)
    return n if n is not None and -(2**31) <= n < 2**31 else None


def _money(v):
    t = _text(v)
    if t is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 16 else None


def _date(v):
    t = _text(v)
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def _expected(row):
    _bill, c, s, p, d, sp, pr, q, tot, _src, _landed = row
    keys = [_bigint(c), _bigint(s), _bigint(sp)]
    price, qty, total = _money(pr), _int(q), _money(tot)
    if total is None and price is not None and qty is not None:
        filled = price * qty
        total = filled if abs(filled) < Decimal(10) ** 16 else None
    if any(k is None for k in keys):
        return "bad_key"
    if _date(d) is None:
        return "bad_date"
    if total is None:
        return "bad_amount"
    return (keys[0], keys[1], _text(p).lower() if _text(p) else None, _date(d), keys[2], price, qty, total)


# Made-up raw field values mixing valid text with the kinds of junk tills produce.
keys = st.one_of(
    st.none(), st.just(""), st.sampled_from(["N/A", "#REF!", "abc", "+5", "1e3", "5.0", "-", "99999999999999999999"]),
    st.integers(-5, 10**6).map(str), st.integers(0, 999).map(lambda n: f"  {n} "),
)
dates = st.one_of(
    st.none(), st.just(""), st.dates(dt.date(1999, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["2024-02-30", "2023-02-29", "2024-2-3", "03/05/2024", "2024-03-05 00:00:00", " 2024-02-29 "]),
)
amounts = st.one_of(
    st.none(), st.just(""), st.sampled_from(["151.20000000000002", "0.125", "-0.125", "1e3", ".5", "5.", "+5"]),
    st.decimals(-10**5, 10**5, places=3, allow_nan=False, allow_infinity=False).map(str),
)
quantities = st.one_of(st.none(), st.just(""), st.integers(-20, 20).map(str), st.sampled_from(["2.0", "x", "3000000000"]))
names = st.one_of(st.none(), st.just(""), st.sampled_from(["  RICE ", "Müsli 1KG", "tea", " \tOil\n"]))
rows = st.lists(
    st.tuples(keys, keys, names, dates, keys, amounts, quantities, amounts), min_size=1, max_size=60
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_cleaning_agrees_with_a_plain_statement_of_the_rules(spark, generated):
    raw = [raw_line(c, s, p, d, sp, pr, q, t) for c, s, p, d, sp, pr, q, t in generated]
    classified = cleaning.classify_sales(raw_sales(spark, raw)).collect()
    by_outcome = {}
    for r in classified:
        got = r.reject_reason or (
            r._p_customer_id, r._p_store_id, r._p_product_name, r._p_sales_date, r._p_sales_person_id,
            r._p_price, r._p_quantity, r._p_total_cost,
        )
        by_outcome.setdefault(tuple(r[c] for c in cleaning.RAW_COLUMNS), []).append(got)
    for row in raw:
        assert by_outcome[row][0] == _expected(row), row


def test_reports_ignore_partitioning(spark, small):
    team = star.team_mart_rows(spark, small)
    results = []
    for parts in (3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            results.append(sorted(map(tuple, reports.sales_incentives(team.repartition(parts)).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_additive_reports_sum_to_the_enriched_total(spark, small):
    enriched = star.enriched_fact(spark, small)
    total = enriched.agg({"total_cost": "sum"}).first()[0]
    customer_mart = star.customer_mart_rows(spark, small)
    team = star.team_mart_rows(spark, small)
    assert reports.customer_billing(customer_mart).agg({"total_sales": "sum"}).first()[0] == total
    assert reports.sales_incentives(team).agg({"total_sales": "sum"}).first()[0] == total
    assert reports.store_monthly_trend(team).agg({"total_sales": "sum"}).first()[0] == total
