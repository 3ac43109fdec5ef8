"""Warehouse model: table names, schemas, declared keys and entity specs.

The warehouse is a star: one sales fact (``fato_vendas``) keyed to a calendar
(``dim_tempo``) and to three of four type-2 dimensions (customer, product,
seller; the supplier dimension is kept but not linked to sales). Five daily
feeds (``feed_*``) deliver records for the dimensions and sales; ``etl_log``
holds one row per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
LINE_TOTAL = T.DecimalType(29, 2)
SUM_MONEY = T.DecimalType(38, 2)
CUT = T.DecimalType(38, 4)

# Calendar range of the warehouse: 2000-01-01 to 2050-12-31, keyed yyyyMMdd.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2050, 12, 31)
CALENDAR_DAYS = (CALENDAR_END - CALENDAR_START).days + 1  # 18,628

FACT = "fato_vendas"
LOG = "etl_log"
CALENDAR = "dim_tempo"
SALES_FEED = "feed_vendas"


@dataclass(frozen=True)
class Entity:
    """One versioned dimension and the feed that delivers its records.

    ``tracked`` lists the dimension's tracked columns in digest order;
    ``feed_names`` maps a dimension column to its feed column where they differ.
    """

    name: str
    feed: str
    dimension: str
    business_key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    feed_names: dict[str, str] = field(default_factory=dict)
    label: str = ""

    def feed_column(self, column: str) -> str:
        return self.feed_names.get(column, column)

    @property
    def feed_tracked(self) -> tuple[str, ...]:
        return tuple(self.feed_column(c) for c in self.tracked)

    @property
    def dimension_columns(self) -> tuple[str, ...]:
        return (self.surrogate_key, self.business_key, *self.tracked,
                "dt_inicio", "dt_fim", "ativo", "hash_attr")


CUSTOMER = Entity(
    name="cliente", feed="feed_cliente", dimension="dim_cliente",
    business_key="cod_cliente", surrogate_key="cliente_sk",
    tracked=("nome", "cpf", "email", "dt_nascimento"), label="Cliente",
)
PRODUCT = Entity(
    name="produto", feed="feed_produto", dimension="dim_produto",
    business_key="cod_produto", surrogate_key="produto_sk",
    tracked=("descricao", "categoria", "preco_atual"),
    feed_names={"preco_atual": "preco"}, label="Produto",
)
SELLER = Entity(
    name="vendedor", feed="feed_vendedor", dimension="dim_vendedor",
    business_key="cod_vendedor", surrogate_key="vendedor_sk",
    tracked=("nome", "regiao", "dt_admissao"), label="Vendedor",
)
SUPPLIER = Entity(
    name="fornecedor", feed="feed_fornecedor", dimension="dim_fornecedor",
    business_key="cod_fornecedor", surrogate_key="fornecedor_sk",
    tracked=("nome_fornecedor", "cnpj", "cidade", "uf"), label="Fornecedor",
)

ENTITIES = (CUSTOMER, PRODUCT, SELLER, SUPPLIER)
# The three dimensions the fact points at, in the fact's column order.
FACT_ENTITIES = (CUSTOMER, PRODUCT, SELLER)
ENTITY_BY_NAME = {e.name: e for e in ENTITIES}

# Declared text limits of the staging tables, in characters.
TEXT_LIMITS = {
    "nome": 200, "cpf": 11, "email": 200, "descricao": 300, "categoria": 100,
    "regiao": 100, "nome_fornecedor": 200, "cnpj": 14, "cidade": 100, "uf": 2,
}

FEED_TABLES = ("feed_cliente", "feed_produto", "feed_vendedor", "feed_fornecedor",
               SALES_FEED)
DIMENSION_TABLES = tuple(e.dimension for e in ENTITIES)
WAREHOUSE_TABLES = (*FEED_TABLES, *DIMENSION_TABLES, FACT, LOG)

FEED_KEYS = {e.feed: e.business_key for e in ENTITIES} | {SALES_FEED: "cod_venda"}
STAMPS = ("dt_carga", "source_file")

SALES_FEED_SCHEMA = T.StructType([
    T.StructField("cod_venda", T.LongType(), False),
    T.StructField("cod_cliente", T.LongType(), False),
    T.StructField("cod_produto", T.LongType(), False),
    T.StructField("cod_vendedor", T.LongType(), False),
    T.StructField("dt_venda", T.DateType(), False),
    T.StructField("qtde", T.IntegerType(), True),
    T.StructField("valor_unitario", MONEY, True),
    T.StructField("dt_carga", T.TimestampNTZType(), False),
    T.StructField("source_file", T.StringType(), True),
])

FEED_SCHEMAS = {
    "feed_cliente": T.StructType([
        T.StructField("cod_cliente", T.LongType(), False),
        T.StructField("nome", T.StringType()),
        T.StructField("cpf", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("dt_nascimento", T.DateType()),
        T.StructField("dt_carga", T.TimestampNTZType(), False),
        T.StructField("source_file", T.StringType()),
    ]),
    "feed_produto": T.StructType([
        T.StructField("cod_produto", T.LongType(), False),
        T.StructField("descricao", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("preco", MONEY),
        T.StructField("dt_carga", T.TimestampNTZType(), False),
        T.StructField("source_file", T.StringType()),
    ]),
    "feed_vendedor": T.StructType([
        T.StructField("cod_vendedor", T.LongType(), False),
        T.StructField("nome", T.StringType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("dt_admissao", T.DateType()),
        T.StructField("dt_carga", T.TimestampNTZType(), False),
        T.StructField("source_file", T.StringType()),
    ]),
    "feed_fornecedor": T.StructType([
        T.StructField("cod_fornecedor", T.LongType(), False),
        T.StructField("nome_fornecedor", T.StringType()),
        T.StructField("cnpj", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("dt_carga", T.TimestampNTZType(), False),
        T.StructField("source_file", T.StringType()),
    ]),
    SALES_FEED: SALES_FEED_SCHEMA,
}

FACT_SCHEMA = T.StructType([
    T.StructField("fato_id", T.LongType(), False),
    T.StructField("data_sk", T.IntegerType(), False),
    T.StructField("cliente_sk", T.LongType(), False),
    T.StructField("produto_sk", T.LongType(), False),
    T.StructField("vendedor_sk", T.LongType(), False),
    T.StructField("qtde", T.IntegerType(), False),
    T.StructField("valor_unitario", MONEY, False),
    T.StructField("vl_total", LINE_TOTAL, True),
    T.StructField("cod_venda_origem", T.LongType(), False),
])
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

LOG_SCHEMA = T.StructType([
    T.StructField("logid", T.LongType(), False),
    T.StructField("batchid", T.IntegerType()),
    T.StructField("packagename", T.StringType()),
    T.StructField("starttime", T.TimestampNTZType()),
    T.StructField("endtime", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("recordsprocessed", T.LongType()),
    T.StructField("errormessage", T.StringType()),
])
LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)

# Fact foreign keys: (constraint, fact column, referenced table, referenced column).
FOREIGN_KEYS = (
    ("FK_FATO_CLIENTE", "cliente_sk", "dim_cliente", "cliente_sk"),
    ("FK_FATO_PRODUTO", "produto_sk", "dim_produto", "produto_sk"),
    ("FK_FATO_VENDEDOR", "vendedor_sk", "dim_vendedor", "vendedor_sk"),
    ("FK_FATO_TEMPO", "data_sk", CALENDAR, "data_sk"),
)
