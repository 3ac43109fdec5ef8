"""Customer, demand and monitoring analytics against brute-force versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd

from armazem.operators import analytics as AN


def _customers(spark, rows):
    return spark.createDataFrame(
        rows, "cod_cliente bigint, nome string, cpf string, email string, dt_nascimento date")


def test_identity_groups_are_connected_components(spark):
    # Made-up customers: 1-2 share a tax ID written two ways, 2-3 share an
    # e-mail up to case and spaces, 4 is alone, 5-6 share an e-mail; 7 has none.
    dim = _customers(spark, [
        (1, "A", "123.456.789-01", "a@x.test", None), (2, "B", "12345678901", "Bee@Y.test", None),
        (4, "D", "99999999999", "d@x.test", None), (7, "G", None, None, None)])
    feed = _customers(spark, [
        (3, "C", None, "  bee@y.test ", None), (5, "E", None, "e@x.test", None),
        (6, "F", "", "E@X.TEST", None)])
    got = {r["cod_cliente"]: (r["id_pessoa"], r["chaves_no_grupo"])
           for r in AN.resolve_identities(spark, dim, feed).collect()}
    # Brute force: union-find over shared normalised identifiers.
    ids = {1: {"cpf:12345678901", "email:a@x.test"}, 2: {"cpf:12345678901", "email:bee@y.test"},
           3: {"email:bee@y.test"}, 4: {"cpf:99999999999", "email:d@x.test"},
           5: {"email:e@x.test"}, 6: {"email:e@x.test"}, 7: set()}
    parent = {k: k for k in ids}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for a in ids:
        for b in ids:
            if a < b and ids[a] & ids[b]:
                parent[find(b)] = find(a)
    groups = {}
    for k in ids:
        groups.setdefault(find(k), []).append(k)
    want = {k: (min(g), len(g)) for g in groups.values() for k in g}
    assert got == want


def _sales(spark, rows):
    return spark.createDataFrame(rows, "fato_id bigint, cliente_sk bigint, cod_cliente bigint, "
                                       "qtde int, vl_total decimal(29,2), dia date")


def test_rfm_scores_match_pandas(spark):
    rng = np.random.default_rng(7)
    rows, fid = [], 0
    for cust in range(1, 41):
        for _ in range(int(rng.integers(1, 8))):
            fid += 1
            day = dt.date(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 60)))
            rows.append((fid, cust, cust, 1, Decimal(f"{rng.integers(100, 50000) / 100:.2f}"), day))
    out = {r["cod_cliente"]: r for r in AN.rfm_segments(_sales(spark, rows)).collect()}
    df = pd.DataFrame(rows, columns=["fato_id", "sk", "cod", "qtde", "v", "dia"])
    df["v"] = df["v"].astype(float)
    as_of = df["dia"].max() + dt.timedelta(days=1)
    g = df.groupby("cod").agg(last=("dia", "max"), f=("fato_id", "count"), m=("v", "sum"))
    g["rec"] = [(as_of - d).days for d in g["last"]]

    def score(col, invert=False):
        cuts = np.quantile(g[col].astype(float), [0.2, 0.4, 0.6, 0.8])
        s = 1 + sum((g[col] > c).astype(int) for c in cuts)
        return 6 - s if invert else s
    g["r"], g["fs"], g["ms"] = score("rec", True), score("f"), score("m")
    for cod, row in g.iterrows():
        assert (out[cod]["r"], out[cod]["f"], out[cod]["m"]) == (row["r"], row["fs"], row["ms"])


def test_churn_score_formula(spark):
    rows = [(1, 1, 1, 1, Decimal("10.00"), dt.date(2024, 1, 1)),
            (2, 1, 1, 1, Decimal("10.00"), dt.date(2024, 1, 11)),
            (3, 2, 2, 1, Decimal("10.00"), dt.date(2024, 1, 21))]
    out = {r["cod_cliente"]: r for r in AN.churn_propensity(_sales(spark, rows)).collect()}
    # As of 2024-01-22: customer 1 last bought 11 days ago with a 10-day gap.
    assert out[1]["recencia_dias"] == 11 and out[1]["intervalo_medio_dias"] == 10.0
    assert out[1]["propensao_churn"] == round(1 - np.exp(-11 / 10), 4)
    # Customer 2 has one purchase day and takes the median gap (10 days).
    assert out[2]["propensao_churn"] == round(1 - np.exp(-1 / 10), 4)


def test_masking_hides_personal_fields(spark):
    # Made-up personal data.
    rows = [(1, "Maria da Silva", "123.456.789-01", " Maria.S@Example.test", dt.date(1980, 5, 1)),
            (2, "", "", None, None)]
    dim = _customers(spark, rows)
    out = {(r["tabela"], r["cod_cliente"]): r
           for r in AN.masked_customers(dim, dim, "sal").collect()}
    r = out[("dim_cliente", 1)]
    assert r["nome"] == "M*** d*** S***" and r["cpf"] == "*********01"
    assert r["email"] == "m***@example.test" and r["ano_nascimento"] == 1980
    assert r["cpf_pseudonimo"] == out[("feed_cliente", 1)]["cpf_pseudonimo"]
    assert "12345678901" not in str(r.asDict().values())
    assert out[("dim_cliente", 2)]["cpf_pseudonimo"] is None


def test_forecast_is_weekday_average(spark):
    fact_rows, dims = [], [(10, 100, "CAT", True), (11, 101, "CAT", True)]
    last = dt.date(2024, 2, 29)
    fid = 0
    for k in range(28):
        day = last - dt.timedelta(days=k)
        fid += 1
        fact_rows.append((fid, int(day.strftime("%Y%m%d")), 1, 10, 1, k % 3 + 1,
                          Decimal("1.00"), Decimal("1.00"), fid))
    fact = spark.createDataFrame(fact_rows, "fato_id bigint, data_sk int, cliente_sk bigint, "
                                 "produto_sk bigint, vendedor_sk bigint, qtde int, "
                                 "valor_unitario decimal(18,2), vl_total decimal(29,2), "
                                 "cod_venda_origem bigint")
    dim = spark.createDataFrame(dims, "produto_sk bigint, cod_produto bigint, categoria string, "
                                      "ativo boolean")
    out = AN.demand_forecast(fact, dim).collect()
    by = {(r["nivel"], r["cod_produto"], r["data_prevista"]): r["quantidade_prevista"] for r in out}
    for h in range(1, 8):
        target = last + dt.timedelta(days=h)
        want = np.mean([k % 3 + 1 for k in range(28)
                        if (last - dt.timedelta(days=k)).weekday() == target.weekday()])
        assert abs(by[("produto", 100, target)] - want) < 1e-9
        assert by[("produto", 101, target)] == 0.0
        assert abs(by[("categoria", None, target)] - want) < 1e-9
