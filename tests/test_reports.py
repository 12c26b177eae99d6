"""Report formatting against plain-Python renderings of the same rows."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from trilha.plans import queries


def brl(value) -> str | None:
    if value is None:
        return None
    d = Decimal(str(value)) if isinstance(value, float) else Decimal(value)
    d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    sign = "-" if d < 0 else ""
    whole, cents = f"{abs(d):.2f}".split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    return f"R$ {sign}{'.'.join(groups)},{cents}"


def test_format_brl_matches_python_rendering(spark, sf001):
    report = {r.tipo_pagamento: r for r in queries.q4_payment_types(spark, sf001).collect()}
    formatted = queries.format_brl(spark, sf001).collect()
    assert {r.tipo_pagamento for r in formatted} == set(report)
    for r in formatted:
        assert r.valor_total_fmt == brl(report[r.tipo_pagamento].valor_total)
        assert r.valor_medio_fmt == brl(report[r.tipo_pagamento].valor_medio)


def test_chart_series_reverses_the_ranking(spark, sf001):
    top = [r.orgao for r in queries.q1_top_agencies_by_cost(spark, sf001).collect()]
    series = sorted(queries.chart_series(spark, sf001).collect(), key=lambda r: r.ordem)
    assert [r.orgao for r in series] == list(reversed(top))
