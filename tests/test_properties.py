"""Properties: parsing agrees with a plain-Python parser; answers do not depend on partitioning."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from trilha.functions import parse_amount
from trilha.plans import queries


def python_amount(text: str):
    """Every '.' removed, ',' as decimal point, decimal(10,2) with half-up rounding; None if invalid."""
    t = text.strip(" ")
    if not t:
        return None
    t = t.replace(".", "").replace(",", ".")
    if not t or any(c not in "0123456789.-" for c in t) or t.count(".") > 1 or t.count("-") > 1 \
            or ("-" in t and not t.startswith("-")) or t in ("-", ".", "-."):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("100000000") else None


def brazilian(value: Decimal) -> str:
    sign = "-" if value < 0 else ""
    whole, frac = f"{abs(value):.3f}".split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    return f"{sign}{'.'.join(groups)},{frac}"


amounts = st.decimals(min_value=Decimal("-999999999.999"), max_value=Decimal("999999999.999"), places=3,
                      allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=40), st.booleans())
def test_parse_amount_matches_python(spark, values, pad):
    texts = [(" " + brazilian(v) + " ") if pad else brazilian(v) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.x for r in df.select(parse_amount("s").alias("x")).collect()]
    assert got == [python_amount(t) for t in texts]


def test_answers_do_not_depend_on_partitioning(spark, sf001):
    names = ["q1_top_agencies_by_cost", "q6_destination_states", "gold_agency_spend", "q2_costliest_destinations",
             "distinct_trips_by_mode", "legs_by_destination_label"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append({n: sorted(tuple(r) for r in getattr(queries, n)(spark, sf001).collect()) for n in names})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
