"""Data-quality audits of the warehouse.

Column audits fuse every check into one aggregate over the fact (one scan),
then unpivot the single result row into one row per checked column. Key audits
reduce the fact to its distinct keys per column first (a partial aggregate, so
hot keys cost nothing), then compare those small key sets with the dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armazem.functions.calendar import calendar_dimension
from armazem.functions.expressions import (
    attribute_digest, grade_share, is_integer_text, is_numeric_text, key_to_date,
    parse_text_date, share_percent,
)
from armazem.model import CALENDAR, ENTITIES, FACT, FACT_ENTITIES, FEED_KEYS, FOREIGN_KEYS
from armazem.sources.tables import Tables, literal_frame

AUDITED_FACT_COLUMNS = ("fato_id", "cliente_sk", "produto_sk", "vendedor_sk", "data_sk",
                        "qtde", "valor_unitario", "vl_total")
MEASURES = ("qtde", "valor_unitario", "vl_total")
EXPECTED_TYPES = (("fato_id", "integer"), ("cliente_sk", "integer"), ("produto_sk", "integer"),
                  ("vendedor_sk", "integer"), ("data_sk", "integer"), ("qtde", "integer"),
                  ("valor_unitario", "numeric"), ("vl_total", "numeric"))
TAX_ID_COLUMNS = (("feed_cliente", "cpf"), ("feed_fornecedor", "cnpj"))

# Dimensions the fact points at: (label, fact column, table, key column).
KEY_DIMENSIONS = tuple((e.label, e.surrogate_key, e.dimension, e.surrogate_key)
                       for e in FACT_ENTITIES) + (("Data", "data_sk", CALENDAR, "data_sk"),)

STATUS_NOT_FOUND = "TABELA_NAO_ENCONTRADA"
STATUS_ERROR = "ERRO"


def _per_column(df: DataFrame, columns: Sequence[str], measure: Callable[[Column], Column],
                name_col: str, value_col: str) -> DataFrame:
    """One fused aggregate, then one row per column: (name_col, value_col)."""
    stats = df.agg(*[measure(F.col(c)).alias(c) for c in columns])
    rows = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("bigint").alias(value_col))
            for c in columns]
    return stats.select(F.inline(F.array(*rows)))


def null_audit(fact: DataFrame, columns: Sequence[str] = AUDITED_FACT_COLUMNS) -> DataFrame:
    """NULL count per audited fact column (zero counts listed)."""
    return _per_column(fact, columns, lambda c: F.count_if(c.isNull()), "campo", "nulos")


def negative_audit(fact: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Values below zero per measure; zero and NULL pass."""
    return _per_column(fact, columns, lambda c: F.count_if(c < 0), "campo", "negativos")


def integer_violations(c: Column) -> Column:
    text = c.cast("string")
    return F.count_if(text.isNotNull() & ~is_integer_text(text))


def numeric_violations(c: Column) -> Column:
    text = c.cast("string")
    return F.count_if(text.isNotNull() & ~is_numeric_text(text))


def date_violations(c: Column) -> Column:
    text = c.cast("string")
    return F.count_if(text.isNotNull() & parse_text_date(text).isNull())


def date_key_violations(c: Column) -> Column:
    """Keys that are not 8 characters, outside 19000101..21001231, or no real day."""
    text = c.cast("string")
    bad = ((F.length(text) != 8)
           | ~c.cast("bigint").between(19000101, 21001231)
           | key_to_date(c).isNull())
    return F.count_if(text.isNotNull() & bad)


def tax_id_conformance(tables: Tables, rule: Callable[[Column], Column],
                       columns: Sequence[tuple[str, str]] = TAX_ID_COLUMNS) -> DataFrame:
    """Per (table, column): non-NULL values failing ``rule`` (integer or numeric)."""
    parts = [_per_column(tables[t], [c], rule, "campo", "inconsistencias")
             .select(F.lit(t).alias("tabela"), "campo", "inconsistencias")
             for t, c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_conformance(fact: DataFrame, columns: Sequence[str] = ("data_sk",)) -> DataFrame:
    return _per_column(fact, columns, date_violations, "campo", "inconsistencias")


def date_key_audit(fact: DataFrame, column: str = "data_sk") -> DataFrame:
    return _per_column(fact, [column], date_key_violations, "campo", "invalidos")


def type_audit(fact: DataFrame, expected: Sequence[tuple[str, str]] = EXPECTED_TYPES) -> DataFrame:
    """Declared vs actual type per column, with values whose text breaks the rule."""
    types = {f.name: f.dataType.simpleString().lower() for f in fact.schema.fields}
    present = [(c, kind) for c, kind in expected if c in types]
    aggs = [(integer_violations if kind == "integer" else numeric_violations)(F.col(c)).alias(c)
            for c, kind in present]
    stats = fact.agg(*aggs) if aggs else fact.sparkSession.range(1).select()
    rows = []
    for c, kind in expected:
        if c in types:
            count = F.col(c).cast("bigint")
            status = F.when(count == 0, F.lit("OK")).otherwise(F.lit("INCONSISTENTE"))
            rows.append(F.struct(F.lit(c).alias("campo"), F.lit(kind).alias("tipo_esperado"),
                                 F.lit(types[c]).alias("tipo_real"), status.alias("status"),
                                 count.alias("inconsistencias")))
        else:
            rows.append(F.struct(F.lit(c).alias("campo"), F.lit(kind).alias("tipo_esperado"),
                                 F.lit("N/A").alias("tipo_real"),
                                 F.lit("COLUNA_NAO_ENCONTRADA").alias("status"),
                                 F.lit(0).cast("bigint").alias("inconsistencias")))
    return stats.select(F.inline(F.array(*rows)))


# --- key coverage -----------------------------------------------------------------------

def fact_key_counts(fact: DataFrame, dims: Sequence[tuple[str, str]]) -> DataFrame:
    """(dimensao, k, n): fact rows per distinct non-NULL key, for several key columns.

    One scan of the fact: the key columns are unpivoted and counted together;
    partial aggregation collapses hot keys before the shuffle.
    """
    rows = [F.struct(F.lit(label).alias("dimensao"), F.col(c).cast("bigint").alias("k"))
            for label, c in dims]
    return (fact.select(F.inline(F.array(*rows))).where(F.col("k").isNotNull())
            .groupBy("dimensao", "k").agg(F.count(F.lit(1)).alias("n")))


def _dimension_keys(spark: SparkSession, tables: Tables, table: str, key: str) -> DataFrame:
    if table == CALENDAR:
        return calendar_dimension(spark).select(F.col("data_sk").cast("bigint").alias("k"))
    return tables[table].select(F.col(key).cast("bigint").alias("k"))


def _readable(spark: SparkSession, tables: Tables, dims) -> tuple[list, list]:
    ok, missing = [], []
    for label, fact_col, table, key in dims:
        try:
            keys = _dimension_keys(spark, tables, table, key)
            ok.append((label, fact_col, table, key, keys))
        except Exception:  # a missing table is reported, not raised
            missing.append((label, fact_col, table, key))
    return ok, missing


USED_SCHEMA = T.StructType([
    T.StructField("dimensao", T.StringType()), T.StructField("tabela", T.StringType()),
    T.StructField("total_registros", T.LongType()),
    T.StructField("registros_orfaos", T.LongType()),
    T.StructField("percentual_orfaos", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("share", T.DoubleType()),
])


def unused_dimension_rows(spark: SparkSession, tables: Tables, dims=KEY_DIMENSIONS,
                          warn_up_to: float = 5.0, keep_share: bool = False) -> DataFrame:
    """Dimension rows no fact uses, as a share of all rows, graded.

    The distinct fact keys (one fused scan) are left-joined from the union of all
    dimension keys, so each dimension is counted in the same job.
    """
    ok, missing = _readable(spark, tables, dims)
    parts = []
    if ok:
        used = fact_key_counts(tables[FACT], [(label, c) for label, c, _, _, _ in ok]) \
            .select("dimensao", "k", F.lit(True).alias("used"))
        dim_keys = None
        for label, _, table, _, keys in ok:
            part = keys.select(F.lit(label).alias("dimensao"), F.lit(table).alias("tabela"), "k")
            dim_keys = part if dim_keys is None else dim_keys.unionByName(part)
        joined = dim_keys.join(used, ["dimensao", "k"], "left")
        counts = joined.groupBy("dimensao", "tabela").agg(
            F.count(F.lit(1)).alias("total_registros"),
            F.count_if(F.col("used").isNull()).alias("registros_orfaos"))
        share = share_percent(F.col("registros_orfaos"), F.col("total_registros"))
        # Empty dimensions have no rows to group: list them with zero counts.
        labels = literal_frame(spark, [(label, table) for label, _, table, _, _ in ok],
                                       "dimensao string, tabela string")
        counts = labels.join(counts, ["dimensao", "tabela"], "left").fillna(
            0, ["total_registros", "registros_orfaos"])
        parts.append(counts.select(
            "dimensao", "tabela", "total_registros", "registros_orfaos",
            F.bround(share, 2).alias("percentual_orfaos"),
            grade_share(share, warn_up_to).alias("status"), share.alias("share")))
    if missing:
        parts.append(literal_frame(spark, 
            [(label, table, 0, 0, 0.0, STATUS_NOT_FOUND, 0.0) for label, _, table, _ in missing],
            USED_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if keep_share else out.drop("share")


DANGLING_SCHEMA = T.StructType([
    T.StructField("dimensao", T.StringType()), T.StructField("chave_fato", T.StringType()),
    T.StructField("total_fato", T.LongType()), T.StructField("sem_dimensao", T.LongType()),
    T.StructField("percentual_sem_dim", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("share", T.DoubleType()),
])


def dangling_counts(spark: SparkSession, tables: Tables, dims=KEY_DIMENSIONS) -> tuple:
    """(counts frame, missing dims): fact rows per key column with and without a match."""
    ok, missing = _readable(spark, tables, dims)
    if not ok:
        return None, missing
    counted = fact_key_counts(tables[FACT], [(label, c) for label, c, _, _, _ in ok])
    dim_keys = None
    for label, _, _, _, keys in ok:
        part = keys.distinct().select(F.lit(label).alias("dimensao"), "k",
                                      F.lit(True).alias("found"))
        dim_keys = part if dim_keys is None else dim_keys.unionByName(part)
    joined = counted.join(dim_keys, ["dimensao", "k"], "left")
    counts = joined.groupBy("dimensao").agg(
        F.sum("n").alias("total_fato"),
        F.sum(F.when(F.col("found").isNull(), F.col("n")).otherwise(0)).alias("sem_dimensao"))
    labels = literal_frame(spark, [(label, c) for label, c, _, _, _ in ok],
                                   "dimensao string, chave_fato string")
    counts = labels.join(counts, "dimensao", "left").fillna(0, ["total_fato", "sem_dimensao"])
    return counts, missing


def dangling_fact_keys(spark: SparkSession, tables: Tables, dims=KEY_DIMENSIONS,
                       warn_up_to: float = 1.0, keep_share: bool = False) -> DataFrame:
    """Fact rows whose non-NULL key matches no dimension row, as a share, graded."""
    counts, missing = dangling_counts(spark, tables, dims)
    parts = []
    if counts is not None:
        share = share_percent(F.col("sem_dimensao"), F.col("total_fato"))
        parts.append(counts.select(
            "dimensao", "chave_fato", F.col("total_fato").cast("bigint"),
            F.col("sem_dimensao").cast("bigint"), F.bround(share, 2).alias("percentual_sem_dim"),
            grade_share(share, warn_up_to).alias("status"), share.alias("share")))
    if missing:
        parts.append(literal_frame(spark, 
            [(label, c, 0, 0, 0.0, STATUS_NOT_FOUND, 0.0) for label, c, _, _ in missing],
            DANGLING_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if keep_share else out.drop("share")


def foreign_key_audit(spark: SparkSession, tables: Tables, keys=FOREIGN_KEYS) -> DataFrame:
    """Each declared foreign key of the fact with the rows that break it."""
    dims = [(name, fact_col, ref_table, ref_col) for name, fact_col, ref_table, ref_col in keys]
    counts, _ = dangling_counts(spark, tables, dims)
    spec = literal_frame(spark, 
        [(name, FACT, ref_table, fact_col, ref_col) for name, fact_col, ref_table, ref_col in keys],
        "nome string, tabela string, tabela_ref string, coluna string, coluna_ref string")
    return spec.join(counts.select(F.col("dimensao").alias("nome"),
                                   F.col("sem_dimensao").cast("bigint").alias("violacoes")),
                     "nome", "left").orderBy("nome")


def unused_dimension_sample(tables: Tables, n: int = 10) -> DataFrame:
    """Per entity dimension, the ``n`` unused rows with the smallest surrogate keys.

    Each is a top-k (``TakeOrderedAndProject``): partitions keep their own
    best ``n`` and only those are merged.
    """
    fact = tables[FACT]
    parts = []
    for e in FACT_ENTITIES:
        used = fact.select(F.col(e.surrogate_key).alias("sk")).where(F.col("sk").isNotNull())
        dim = tables[e.dimension].select(F.col(e.surrogate_key).cast("bigint").alias("sk"),
                                         F.col(e.business_key).cast("bigint").alias("cod"),
                                         "ativo")
        unused = dim.join(used.distinct(), "sk", "left_anti")
        parts.append(unused.orderBy("sk").limit(n).select(
            F.lit(e.label).alias("dimensao"), "sk", "cod", "ativo"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hash_consistency_audit(tables: Tables, entities=ENTITIES) -> DataFrame:
    """Rows whose stored digest differs from the digest of their tracked columns."""
    parts = []
    for e in entities:
        dim = tables[e.dimension]
        differs = ~F.col("hash_attr").eqNullSafe(attribute_digest(e.tracked))
        parts.append(dim.agg(F.count(F.lit(1)).alias("linhas"),
                             F.count_if(differs).alias("divergentes"))
                     .select(F.lit(e.dimension).alias("tabela"), "linhas", "divergentes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_keys(entities=ENTITIES) -> list[tuple[str, tuple[str, ...]]]:
    """Every declared primary or unique key: (table, key columns)."""
    keys: list[tuple[str, tuple[str, ...]]] = []
    for e in entities:
        keys.append((e.dimension, (e.surrogate_key,)))
        keys.append((e.dimension, (e.business_key, "dt_fim")))
    keys += [(FACT, ("fato_id",)), (FACT, ("cod_venda_origem",)), ("etl_log", ("logid",))]
    for feed, key in FEED_KEYS.items():
        keys.append((feed, ("source_file", key)))
    return keys


def primary_key_audit(tables: Tables, keys=None) -> DataFrame:
    """Distinct key values held by more than one row, per declared key (NULL is a value)."""
    parts = []
    for table, cols in (keys or declared_keys()):
        grouped = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(grouped.agg(F.count_if(F.col("n") > 1).alias("duplicados"))
                     .select(F.lit(table).alias("tabela"), F.lit(",".join(cols)).alias("colunas"),
                             F.col("duplicados").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("tabela", "colunas")


AUDIT_SCHEMA = T.StructType([
    T.StructField("origem", T.StringType()), T.StructField("item", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("valor", T.DoubleType()),
])
ATTENTION = ("ATENÇÃO", "CRÍTICO", STATUS_ERROR, STATUS_NOT_FOUND)


def warehouse_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Only the findings that need attention; an empty result means a pass.

    Runs the type audit, the unused-row audit and the dangling-key audit. Each
    check runs on its own; a check that fails becomes an 'ERRO' finding and the
    others still run. The findings are a handful of rows.
    """
    findings: list[tuple] = []

    def run(origem: str, check: Callable[[], list[tuple]]) -> None:
        try:
            findings.extend(check())
        except Exception as exc:  # a failed check is itself a finding
            findings.append((origem, type(exc).__name__, STATUS_ERROR, None))

    def types() -> list[tuple]:
        rows = type_audit(tables[FACT]).where(F.col("status") != "OK").collect()
        return [("TIPO", r["campo"], r["status"], float(r["inconsistencias"])) for r in rows]

    def unused(dims) -> list[tuple]:
        rows = unused_dimension_rows(spark, tables, dims, keep_share=True) \
            .where(F.col("status").isin(*ATTENTION)).collect()
        return [("ORFAOS_DIMENSAO", r["dimensao"], r["status"], r["share"]) for r in rows]

    def dangling(dims) -> list[tuple]:
        rows = dangling_fact_keys(spark, tables, dims, keep_share=True) \
            .where(F.col("status").isin(*ATTENTION)).collect()
        return [("SEM_DIMENSAO", r["dimensao"], r["status"], r["share"]) for r in rows]

    def by_dimension(origem: str, check: Callable[..., list[tuple]]) -> None:
        """All dimensions in one job; if that fails, each on its own and under its name."""
        try:
            findings.extend(check(KEY_DIMENSIONS))
        except Exception:
            for dimension in KEY_DIMENSIONS:
                try:
                    findings.extend(check((dimension,)))
                except Exception:
                    findings.append((origem, dimension[0], STATUS_ERROR, None))

    run("TIPO", types)
    by_dimension("ORFAOS_DIMENSAO", unused)
    by_dimension("SEM_DIMENSAO", dangling)
    return literal_frame(spark, findings, AUDIT_SCHEMA)


def load_counts(tables: Tables) -> DataFrame:
    """Current customer versions and all fact rows, as one row."""
    active = tables["dim_cliente"].agg(F.count_if(F.col("ativo")).alias("clientes_ativos"))
    facts = tables[FACT].agg(F.count(F.lit(1)).alias("total_fatos"))
    return active.crossJoin(facts)


def feed_duplicate_report(tables: Tables, feeds=tuple(FEED_KEYS.items())) -> DataFrame:
    """Per feed file: rows, exact copies and keys sent with conflicting values."""
    parts = []
    for feed, key in feeds:
        df = tables[feed]
        payload = [c for c in df.columns if c != "dt_carga"]
        distinct_rows = df.select(*payload).distinct()
        per_key = distinct_rows.groupBy("source_file", key).agg(F.count(F.lit(1)).alias("versions"))
        per_file = per_key.groupBy("source_file").agg(
            F.sum("versions").alias("distintas"),
            F.count_if(F.col("versions") > 1).alias("chaves_conflito"))
        rows = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("linhas"))
        per_file = per_file.withColumnRenamed("source_file", "_file")
        joined = rows.join(per_file, rows["source_file"].eqNullSafe(per_file["_file"]), "left")
        parts.append(joined.select(
            F.lit(feed).alias("tabela"), "source_file", "linhas",
            (F.col("linhas") - F.col("distintas")).alias("copias"),
            F.col("chaves_conflito").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_sales_report(feed: DataFrame) -> DataFrame:
    """Per sales file: distinct sales, late ones (lag > 1 day), future ones, max and p95 lag.

    The p95 is Spark's exact ``percentile`` per file; its buffer holds one entry
    per distinct lag value (a few thousand at most), not per sale.
    """
    pairs = feed.select("source_file", "cod_venda", "dt_venda",
                        F.to_date("dt_carga").alias("dia_carga")).distinct()
    lag = F.datediff(F.col("dia_carga"), F.col("dt_venda"))
    return (pairs.withColumn("lag", lag).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("vendas"),
        F.count_if(F.col("lag") > 1).alias("atrasadas"),
        F.count_if(F.col("lag") < 0).alias("futuras"),
        F.max("lag").cast("int").alias("atraso_max"),
        F.percentile(F.col("lag"), 0.95).alias("atraso_p95")))


def dimension_change_summary(tables: Tables, entities=ENTITIES) -> DataFrame:
    """Versions opened and closed per month per dimension, and keys that changed."""
    parts = []
    for e in entities:
        dim = tables[e.dimension]
        opened = dim.select(F.trunc("dt_inicio", "month").alias("mes"),
                            F.col(e.business_key).cast("bigint").alias("cod"),
                            F.lit(1).alias("aberta"), F.lit(0).alias("fechada"))
        closed = dim.where(F.col("dt_fim").isNotNull()).select(
            F.trunc("dt_fim", "month").alias("mes"), F.lit(None).cast("bigint").alias("cod"),
            F.lit(0).alias("aberta"), F.lit(1).alias("fechada"))
        events = opened.unionByName(closed).where(F.col("mes").isNotNull())
        parts.append(events.groupBy("mes").agg(
            F.sum("aberta").cast("bigint").alias("abertas"),
            F.sum("fechada").cast("bigint").alias("fechadas"),
            F.count_distinct(F.when(F.col("aberta") == 1, F.col("cod"))).cast("bigint")
            .alias("chaves"))
            .select(F.lit(e.dimension).alias("tabela"), "mes", "abertas", "fechadas", "chaves"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_as_of(dim: DataFrame, entity, day) -> DataFrame:
    """Each key's version valid on ``day``: dt_inicio <= day < dt_fim (open if NULL)."""
    valid = (F.col("dt_inicio") <= F.lit(day)) & (F.col("dt_fim").isNull()
                                                 | (F.col("dt_fim") > F.lit(day)))
    return dim.where(valid).select(entity.business_key, entity.surrogate_key, *entity.tracked)
