"""Edge cases at every threshold, on rows the tests build (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from armazem.functions.expressions import attribute_digest, key_to_date
from armazem.model import CUSTOMER
from armazem.operators import quality as Q
from armazem.operators import runlog as L
from armazem.operators.scd2 import classify
from armazem.sources.tables import Tables


def test_conformance_patterns(spark):
    values = ["12", "-7", "+3", "1.5", "1,5", "abc", "NaN", "$", "", " 12", "1e5", ".5", "5.",
              "Infinity", "123.456.789-01", None]
    df = spark.createDataFrame([(v,) for v in values], "cpf string")
    row = df.agg(Q.integer_violations(F.col("cpf")).alias("i"),
                 Q.numeric_violations(F.col("cpf")).alias("n")).first()
    # Integers: 12, -7, +3 pass.
    assert row["i"] == len(values) - 1 - 3
    # Numbers: 12, -7, +3, 1.5, 1e5, .5, 5. pass.
    assert row["n"] == len(values) - 1 - 7


def test_date_key_faults(spark):
    keys = [20240229, 20230229, 20241301, 2024011, 18991231, 21010101, None, 19000101,
            21001231, 99991231]
    fact = spark.createDataFrame([(k,) for k in keys], "data_sk int")
    assert Q.date_key_audit(fact).first()["invalidos"] == 6
    # Text dates: any real day in either format passes, range not checked.
    assert Q.date_conformance(fact).first()["inconsistencias"] == 3
    days = [r[0] for r in fact.select(key_to_date(F.col("data_sk"))).collect()]
    assert days[0] == dt.date(2024, 2, 29) and days[1] is None


def _grading_tables(spark, used: int, total: int, dangling: int):
    dim = spark.createDataFrame([(i, i, True) for i in range(1, total + 1)],
                                "cliente_sk bigint, cod_cliente bigint, ativo boolean")
    rows = [(i, 20240101, i, 1, 1) for i in range(1, used + 1)]
    rows += [(1000 + j, 20240101, 5000 + j, 1, 1) for j in range(dangling)]
    rows += [(2000, 20240101, None, 1, 1)]
    fact = spark.createDataFrame(rows, "fato_id bigint, data_sk int, cliente_sk bigint, "
                                       "produto_sk bigint, vendedor_sk bigint")
    return Tables(spark, None, {"fato_vendas": fact, "dim_cliente": dim})


def test_unused_rows_grades(spark):
    dims = (("Cliente", "cliente_sk", "dim_cliente", "cliente_sk"),)
    for used, status in ((100, "OK"), (95, "ATENÇÃO"), (94, "CRÍTICO")):
        r = Q.unused_dimension_rows(spark, _grading_tables(spark, used, 100, 0), dims).first()
        assert r["status"] == status and r["registros_orfaos"] == 100 - used
    empty = Tables(spark, None, {
        "fato_vendas": _grading_tables(spark, 1, 1, 0)["fato_vendas"],
        "dim_cliente": spark.createDataFrame([], "cliente_sk bigint")})
    r = Q.unused_dimension_rows(spark, empty, dims).first()
    assert (r["total_registros"], r["percentual_orfaos"], r["status"]) == (0, 0.0, "OK")
    missing = Tables(spark, "/nonexistent-folder-for-test", {
        "fato_vendas": _grading_tables(spark, 1, 1, 0)["fato_vendas"]})
    r = Q.unused_dimension_rows(spark, missing, dims).first()
    assert r["status"] == "TABELA_NAO_ENCONTRADA"


def test_dangling_keys_grades(spark):
    dims = (("Cliente", "cliente_sk", "dim_cliente", "cliente_sk"),)
    for dangling, status in ((0, "OK"), (1, "ATENÇÃO"), (2, "CRÍTICO")):
        tables = _grading_tables(spark, 100 - dangling, 100, dangling)
        r = Q.dangling_fact_keys(spark, tables, dims).first()
        # NULL keys are left out of the denominator.
        assert r["total_fato"] == 100 and r["sem_dimensao"] == dangling and r["status"] == status


def test_warehouse_audit_reports_missing_tables(spark):
    fact = _grading_tables(spark, 50, 100, 2)["fato_vendas"]
    tables = Tables(spark, "/nonexistent-folder-for-test", {"fato_vendas": fact})
    findings = {(r["origem"], r["item"]): r["status"]
                for r in Q.warehouse_audit(spark, tables).collect()}
    assert findings[("ORFAOS_DIMENSAO", "Cliente")] == "TABELA_NAO_ENCONTRADA"
    assert findings[("ORFAOS_DIMENSAO", "Data")] == "CRÍTICO"
    assert ("TIPO", "qtde") in findings  # the column is missing from this fact


def test_run_status_alert_boundaries(spark):
    now = dt.datetime(2024, 3, 22, 0, 0, 0)
    rows = [(1, "RUNNING", dt.datetime(2024, 3, 21, 23, 0, 0), None),      # 60 boundaries
            (2, "RUNNING", dt.datetime(2024, 3, 21, 22, 59, 59), None),    # 61 boundaries
            (3, "SUCCESS", dt.datetime(2024, 3, 21, 10, 0, 59), dt.datetime(2024, 3, 21, 10, 1)),
            (4, None, None, None)]
    log = spark.createDataFrame(
        [(i, None, "p", s, e, st, None, None) for i, st, s, e in rows],
        "logid bigint, batchid int, packagename string, starttime timestamp_ntz, "
        "endtime timestamp_ntz, status string, recordsprocessed bigint, errormessage string")
    out = {r["logid"]: r for r in L.run_status(log, now).collect()}
    assert out[1]["duracao_minutos"] == 60 and out[1]["status_alerta"] == "RUNNING"
    assert out[2]["duracao_minutos"] == 61 and out[2]["status_alerta"] == L.LONG_RUN_ALERT
    assert out[3]["duracao_minutos"] == 1 and out[3]["status_alerta"] == "SUCCESS"
    assert out[4]["duracao_minutos"] is None and out[4]["status_alerta"] is None
    kept = L.log_retention(log.union(log.limit(0)), now, days=30)
    assert kept.deleted == 0 and kept.kept.count() == 4


def test_retention_cutoff_is_inclusive(spark):
    now = dt.datetime(2024, 3, 22)
    starts = [dt.datetime(2024, 2, 21), dt.datetime(2024, 2, 20, 23, 59, 59), None]
    log = spark.createDataFrame([(i, s) for i, s in enumerate(starts)],
                                "logid bigint, starttime timestamp_ntz")
    result = L.log_retention(log, now, 30)
    assert result.deleted == 1 and sorted(r["logid"] for r in result.kept.collect()) == [0, 2]


def test_digest_laws_and_null_equals_empty(spark):
    import unicodedata
    nfd = unicodedata.normalize("NFD", "Conceição")
    rows = [(1, None, "x"), (2, "", "x"), (3, "a ", "x"), (4, "a", "x"), (5, nfd, "x"),
            (6, "Conceição", "x")]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    got = {r["k"]: bytes(r["h"]) for r in df.select("k", attribute_digest(["a", "b"]).alias("h"))
           .collect()}
    assert got[1] == got[2] and got[3] != got[4] and got[5] != got[6] and len(got[1]) == 16
    import hashlib
    assert got[4] == hashlib.md5("a|x".encode("utf-8")).digest()


def test_scd2_classification(spark):
    dim = spark.createDataFrame(
        [(1, 10, "Ana", "1", "a@x", None, dt.date(2024, 1, 1), None, True),
         (2, 11, "Bia", "2", None, None, dt.date(2024, 1, 1), None, True)],
        "cliente_sk bigint, cod_cliente bigint, nome string, cpf string, email string, "
        "dt_nascimento date, dt_inicio date, dt_fim date, ativo boolean")
    dim = dim.withColumn("hash_attr", attribute_digest(CUSTOMER.tracked))
    staged = spark.createDataFrame(
        [(10, "Ana", "1", "a@x", None), (11, "Bia", "2", "", None), (12, "Caio", "3", None, None)],
        "cod_cliente bigint, nome string, cpf string, email string, dt_nascimento date") \
        .withColumn("hash_attr", attribute_digest(CUSTOMER.tracked))
    out = {r["cod_cliente"]: r["acao"] for r in classify(CUSTOMER, staged, dim).collect()}
    # NULL e-mail sent as '' is no change.
    assert out == {10: "SEM_ALTERACAO", 11: "SEM_ALTERACAO", 12: "NOVO"}
    older = {r["cod_cliente"]: r["acao"]
             for r in classify(CUSTOMER, staged.withColumn("nome", F.lit("Outro"))
                               .withColumn("hash_attr", attribute_digest(CUSTOMER.tracked)),
                               dim, dt.date(2023, 12, 31)).collect()}
    assert older[10] == "ANTIGO" and older[12] == "NOVO"
