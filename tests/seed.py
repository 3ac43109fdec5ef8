"""A garden shop with four sales over a weekend, made up for the tests. No person,
tax ID or e-mail in it is real."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from armazem.model import ENTITIES, FACT_SCHEMA, FEED_SCHEMAS, LOG_SCHEMA

D1 = dt.date(2024, 3, 3)
D2 = dt.date(2024, 3, 4)


def at(day: dt.date, hour: int = 2, micro: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, 0, 0, micro)


def stamp(day: dt.date, entity: str, rerun: bool = False) -> tuple[dt.datetime, str]:
    suffix = "_r2" if rerun else ""
    return at(day, 14 if rerun else 2), f"{entity}_{day:%Y%m%d}{suffix}.csv"


def seed_feeds(spark, days=(D1,)):
    """Feeds of the seed: all entities sent on the first day; sales on both days."""
    t, f = stamp(days[0], "clientes")
    cliente = [(1, "Íris Quintela", "10000000019", "iris@garden.test", dt.date(1988, 11, 23), t, f),
               (2, "Otto Brandão", "20000000027", "otto@garden.test", dt.date(1969, 4, 2), t, f),
               (3, "Zélia Prado", "30000000035", "zelia@garden.test", dt.date(2001, 2, 14), t, f)]
    t, f = stamp(days[0], "produtos")
    produto = [(1, "Banco de madeira", "MOVEIS", Decimal("320.00"), t, f),
               (2, "Regador", "JARDIM", Decimal("40.00"), t, f),
               (3, "Muda de lavanda", "JARDIM", Decimal("15.00"), t, f)]
    t, f = stamp(days[0], "vendedores")
    vendedor = [(1, "Bento", "CENTRO-OESTE", dt.date(2018, 8, 6), t, f),
                (2, "Lídia", "NORTE", dt.date(2019, 3, 11), t, f),
                (3, "Tomé", "SUL", dt.date(2023, 10, 2), t, f)]
    t, f = stamp(days[0], "fornecedores")
    fornecedor = [(1, "Viveiro Aurora", "10000000000019", "Goiânia", "GO", t, f),
                  (2, "Marcenaria Cedro", "20000000000027", "Belém", "PA", t, f)]
    t1, f1 = stamp(D1, "vendas")
    t2, f2 = stamp(D2, "vendas")
    vendas = [(1, 2, 3, 1, D1, 4, Decimal("12.50"), t1, f1),
              (2, 1, 1, 3, D1, 1, Decimal("320.00"), t1, f1),
              (3, 2, 2, 1, D2, 3, Decimal("40.00"), t2, f2),
              (4, 3, 3, 2, D2, 6, Decimal("15.00"), t2, f2)]
    rows = {"feed_cliente": cliente, "feed_produto": produto, "feed_vendedor": vendedor,
            "feed_fornecedor": fornecedor, "feed_vendas": vendas}
    return {name: spark.createDataFrame(data, FEED_SCHEMAS[name]) for name, data in rows.items()}


def empty_dimension(spark, entity):
    from pyspark.sql import types as T
    types = {"dt_nascimento": T.DateType(), "dt_admissao": T.DateType(),
             "preco_atual": T.DecimalType(18, 2)}
    fields = [T.StructField(entity.surrogate_key, T.LongType()),
              T.StructField(entity.business_key, T.LongType())]
    fields += [T.StructField(c, types.get(c, T.StringType())) for c in entity.tracked]
    fields += [T.StructField("dt_inicio", T.DateType()), T.StructField("dt_fim", T.DateType()),
               T.StructField("ativo", T.BooleanType()), T.StructField("hash_attr", T.BinaryType())]
    return spark.createDataFrame([], T.StructType(fields))


def empty_warehouse(spark):
    from armazem.plans.loads import Warehouse
    dims = {e.name: empty_dimension(spark, e) for e in ENTITIES}
    return Warehouse(dims, spark.createDataFrame([], FACT_SCHEMA),
                     spark.createDataFrame([], LOG_SCHEMA))
