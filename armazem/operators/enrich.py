"""Star join and the per-sale labels of the sales analysis.

*Analysable* sales are fact rows with a non-NULL line total. Every cut point is
an exact interpolated quantile over all analysable rows (never per partition),
rounded to four places; a value equal to a cut takes the lower label.

Per-entity totals (seller and customer revenue, first purchase date) are
aggregated with map-side partial aggregation, written, and joined back by surrogate
key. As a table of its own with one row per key, that side is looked up in memory
(:func:`armazem.operators.lookups.lookup`), so a hot key such as the walk-in customer is
never sorted, and adaptive execution can split its partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.calendar import calendar_dimension
from armazem.functions.expressions import key_to_date
from armazem.model import CALENDAR_END, CALENDAR_START, CUT, SUM_MONEY
from armazem.operators.lookups import lookup
from armazem.operators.quantiles import (
    DEFAULT_EXACT_LIMIT, exact_cuts, rounded_cut, small_exact_quantiles,
)
from armazem.session import new_run_dir
from armazem.sources.tables import literal_frame

# Label texts, as the reports print them.
BAND_LABELS = ("Low", "Medium", "High")
SELLER_LABELS = ("Baixa Performance", "Média Performance", "Alta Performance")
TICKET_LABELS = ("Ticket Baixo", "Ticket Alto")
TIER_LABELS = ("Bronze", "Prata", "Ouro")
DAY_LABELS = ("Fim de Semana", "Dia Útil")
FIRST_LABELS = ("Novo", "Recorrente")
# Southern-hemisphere seasons by month; any other month (or none) is spring.
SEASONS = (("Verão", (12, 1, 2)), ("Outono", (3, 4, 5)), ("Inverno", (6, 7, 8)))
SPRING = "Primavera"

# Cut points: series -> quantile probabilities.
BAND_PROBS = (0.25, 0.75)
SELLER_PROBS = (0.33, 0.66)
TICKET_PROBS = (0.5,)
TIER_PROBS = (0.2, 0.8)

STAR_COLUMNS = (
    "fato_id", "data_sk", "cliente_sk", "produto_sk", "vendedor_sk", "qtde",
    "valor_unitario", "vl_total", "cod_venda_origem",
    "cod_cliente", "nome_cliente", "cpf", "email", "dt_nascimento", "cliente_ativo",
    "cod_produto", "descricao", "categoria", "preco_atual", "dt_inicio", "dt_fim",
    "produto_ativo", "hash_attr",
    "cod_vendedor", "nome_vendedor", "regiao_vendedor", "dt_admissao", "vendedor_ativo",
    "data_completa", "ano", "mes", "trimestre", "nome_mes", "dia", "nome_dia", "fim_de_semana",
)


def analysable(fact: DataFrame) -> DataFrame:
    """Fact rows with a line total: the rows every analysis runs over."""
    return fact.where(F.col("vl_total").isNotNull())


def star_join(fact: DataFrame, dim_cliente: DataFrame | None, dim_produto: DataFrame | None,
              dim_vendedor: DataFrame | None, calendar: DataFrame | None) -> DataFrame:
    """Each analysable sale with the versions it was loaded with and its day.

    Left joins by surrogate key (whatever ``ativo`` says) and by ``data_sk`` to
    the calendar; an unmatched side leaves NULLs. Surrogate keys are unique in
    each dimension, so a side passed as ``None`` is simply left out: a report
    that needs no customer column never joins (or shuffles) the customers.
    The calendar has a fixed size and is broadcast; the dimensions are looked up by
    key, so the sales are never sorted. Customers may bring the columns of :func:`graded_customers`.
    """
    wide = analysable(fact)
    columns = list(STAR_COLUMNS[:9])
    graded = [c for c in GRADED if dim_cliente is not None and c in dim_cliente.columns]
    if dim_cliente is not None:
        customers = dim_cliente.select(
            "cliente_sk", "cod_cliente", F.col("nome").alias("nome_cliente"), "cpf", "email",
            "dt_nascimento", F.col("ativo").alias("cliente_ativo"), *graded)
        wide = wide.join(lookup(customers), "cliente_sk", "left")
        columns += STAR_COLUMNS[9:15]
    if dim_produto is not None:
        products = dim_produto.select(
            "produto_sk", "cod_produto", "descricao", "categoria", "preco_atual", "dt_inicio",
            "dt_fim", F.col("ativo").alias("produto_ativo"), "hash_attr")
        wide = wide.join(lookup(products), "produto_sk", "left")
        columns += STAR_COLUMNS[15:23]
    if dim_vendedor is not None:
        sellers = dim_vendedor.select(
            "vendedor_sk", "cod_vendedor", F.col("nome").alias("nome_vendedor"),
            F.col("regiao").alias("regiao_vendedor"), "dt_admissao",
            F.col("ativo").alias("vendedor_ativo"))
        wide = wide.join(lookup(sellers), "vendedor_sk", "left")
        columns += STAR_COLUMNS[23:28]
    if calendar is not None:
        days = calendar.select("data_sk", "data_completa", "ano", "mes", "trimestre",
                               "nome_mes", "dia", "nome_dia", "fim_de_semana")
        wide = wide.join(F.broadcast(days), "data_sk", "left")
        columns += STAR_COLUMNS[28:]
    return wide.select(*columns, *graded)


def star_join_tables(spark: SparkSession, tables,
                     sides: tuple[str, ...] = ("cliente", "produto", "vendedor", "calendario")
                     ) -> DataFrame:
    """The star join over a table mapping, with only the ``sides`` a report needs."""
    return star_join(
        tables["fato_vendas"],
        tables["dim_cliente"] if "cliente" in sides else None,
        tables["dim_produto"] if "produto" in sides else None,
        tables["dim_vendedor"] if "vendedor" in sides else None,
        calendar_dimension(spark) if "calendario" in sides else None)


def sale_day(data_sk: Column) -> Column:
    """The calendar day of a fact date key, NULL outside the calendar."""
    day = key_to_date(data_sk)
    return F.when(day.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)), day)


def banded(value: Column, cuts: list[Decimal | None], labels: tuple[str, ...]) -> Column:
    """Label by inclusive upper cut points: <= cut[0] -> labels[0], ... else last."""
    expr = None
    for cut, label in zip(cuts, labels):
        cond = value <= F.lit(cut).cast(CUT) if cut is not None else F.lit(False)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def season_of(month: Column) -> Column:
    expr = None
    for label, months in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SPRING))


def unit_ticket_of(total: Column, qty: Column) -> Column:
    """Line total / quantity as a double; NULL when the quantity is 0."""
    return F.when(qty != 0, total.cast("double") / qty.cast("double"))


@dataclass(frozen=True)
class Cuts:
    """The cut points of the labels, computed once over all rows; a series not asked for is empty."""

    band: list = ()
    seller: list = ()
    ticket: list = ()
    tier: list = ()

    def rows(self) -> list[tuple[str, float, Decimal | None]]:
        out = []
        for serie, probs, cuts in (("vl_total", BAND_PROBS, self.band),
                                   ("vendedor", SELLER_PROBS, self.seller),
                                   ("ticket", TICKET_PROBS, self.ticket),
                                   ("cliente", TIER_PROBS, self.tier)):
            out.extend((serie, p, c) for p, c in zip(probs, cuts))
        return out


def seller_totals(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("vendedor_sk").isNotNull()).groupBy("vendedor_sk")
            .agg(F.sum("vl_total").cast(SUM_MONEY).alias("total_vendas_vendedor")))


def customer_totals(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("cliente_sk").isNotNull()).groupBy("cliente_sk")
            .agg(F.sum("vl_total").cast(SUM_MONEY).alias("total_vendas_cliente")))


#: What :func:`graded_customers` says of a customer.
GRADED = ("total_vendas_cliente", "categoria_cliente")

SERIES = ("band", "seller", "ticket", "tier")


def compute_cuts(sales: DataFrame, series: tuple[str, ...] = SERIES, **options) -> Cuts:
    """The cut points of ``series`` over analysable ``sales`` (exact, four places).

    One aggregate counts the series (line totals, tickets, sellers and
    customers with sales); those over sales rows are then ranked in one
    pass when small enough, and each per-entity series in its own.
    """
    ticket = unit_ticket_of(F.col("vl_total"), F.col("qtde"))
    sizes = {"band": F.count("vl_total"), "ticket": F.count(ticket),
             "seller": F.count_distinct("vendedor_sk"), "tier": F.count_distinct("cliente_sk")}
    counts = sales.agg(*[sizes[s].alias(s) for s in series]).first()
    rows = sales.select("vl_total", ticket.alias("t"))
    by_sale = {"band": ("vl_total", BAND_PROBS), "ticket": ("t", TICKET_PROBS)}
    by_sale = {s: by_sale[s] for s in series if s in by_sale}
    cuts = {}
    if by_sale and max(counts[s] for s in by_sale) <= options.get("exact_limit", DEFAULT_EXACT_LIMIT):
        values = small_exact_quantiles(rows, dict(by_sale.values()))
        cuts = {s: [rounded_cut(v) for v in values[column]] for s, (column, _) in by_sale.items()}
    else:
        cuts = {s: exact_cuts(rows, column, probs, n=counts[s], **options)
                for s, (column, probs) in by_sale.items()}
    limit = options.get("exact_limit", DEFAULT_EXACT_LIMIT)

    def saved(totals: DataFrame, n: int) -> DataFrame:
        """Many totals are ranked in several passes; they are written so that each doesn't add up the sales again."""
        if n <= limit:
            return totals
        path = new_run_dir(totals.sparkSession, "totals")
        totals.write.parquet(path)
        return totals.sparkSession.read.schema(totals.schema).parquet(path)

    if "seller" in series:
        cuts["seller"] = exact_cuts(saved(seller_totals(sales), counts["seller"]), "total_vendas_vendedor", SELLER_PROBS,
                                    n=counts["seller"], **options)
    if "tier" in series:
        cuts["tier"] = exact_cuts(saved(customer_totals(sales), counts["tier"]), "total_vendas_cliente", TIER_PROBS,
                                  n=counts["tier"], **options)
    return Cuts(**cuts)


def sale_band(sales: DataFrame, cuts: Cuts) -> DataFrame:
    return sales.withColumn("faixa_venda", banded(F.col("vl_total"), cuts.band, BAND_LABELS))


def with_season(sales: DataFrame) -> DataFrame:
    month = F.month(sale_day(F.col("data_sk"))).cast("tinyint")
    return sales.withColumn("mes", month).withColumn("sazonalidade", season_of(F.col("mes")))


def written(by_key: DataFrame, label: str) -> DataFrame:
    """A table of one row per key, written and read back."""
    folder = new_run_dir(by_key.sparkSession, label)
    by_key.write.parquet(folder)
    return by_key.sparkSession.read.parquet(folder)


def seller_performance(sales: DataFrame, cuts: Cuts) -> DataFrame:
    graded = seller_totals(sales).withColumn(
        "performance_vendedor",
        banded(F.col("total_vendas_vendedor").cast(CUT), cuts.seller, SELLER_LABELS))
    return sales.join(lookup(written(graded, "graded-sellers")), "vendedor_sk", "left")


def unit_ticket(sales: DataFrame) -> DataFrame:
    return sales.withColumn("ticket_medio", unit_ticket_of(F.col("vl_total"), F.col("qtde")))


def ticket_class(sales: DataFrame, cuts: Cuts) -> DataFrame:
    """Requires ``ticket_medio``; a NULL ticket takes the upper class."""
    return sales.withColumn(
        "classificacao_ticket", banded(F.col("ticket_medio"), cuts.ticket, TICKET_LABELS))


def graded_customers(sales: DataFrame, cuts: Cuts) -> DataFrame:
    """(cliente_sk, total_vendas_cliente, categoria_cliente) of all customers with sales."""
    return customer_totals(sales).withColumn(
        "categoria_cliente", banded(F.col("total_vendas_cliente").cast(CUT), cuts.tier, TIER_LABELS))


def customer_tier(sales: DataFrame, cuts: Cuts) -> DataFrame:
    return sales.join(lookup(written(graded_customers(sales, cuts), "graded-customers")), "cliente_sk", "left")


def day_type(sales: DataFrame) -> DataFrame:
    weekend = F.dayofweek(sale_day(F.col("data_sk"))).isin(1, 7)
    return sales.withColumn(
        "tipo_dia", F.when(weekend, F.lit(DAY_LABELS[0])).otherwise(F.lit(DAY_LABELS[1])))


def new_vs_returning(sales: DataFrame) -> DataFrame:
    """First purchase day per ``cliente_sk``; every sale on it is 'Novo'."""
    dated = sales.withColumn("_dia", sale_day(F.col("data_sk")))
    first = (dated.where(F.col("cliente_sk").isNotNull()).groupBy("cliente_sk")
             .agg(F.min("_dia").alias("primeira_compra")))
    out = dated.join(lookup(written(first, "first-purchases")), "cliente_sk", "left")
    label = F.when(F.col("_dia") == F.col("primeira_compra"), F.lit(FIRST_LABELS[0])) \
        .otherwise(F.lit(FIRST_LABELS[1]))
    return out.withColumn("novo_recorrente", label).drop("_dia")


def enrich(sales: DataFrame, cuts: Cuts, first_purchase: bool = True) -> DataFrame:
    """All labels at once over analysable ``sales`` (fact or wide frame)."""
    out = sale_band(sales, cuts)
    if "mes" in sales.columns:
        out = out.withColumn("sazonalidade", season_of(F.col("mes")))
    else:
        out = with_season(out)
    out = seller_performance(out, cuts)
    out = ticket_class(unit_ticket(out), cuts)
    if "categoria_cliente" not in sales.columns:
        out = customer_tier(out, cuts)
    out = day_type(out)
    if first_purchase:
        out = new_vs_returning(out)
    return out


def cuts_frame(spark: SparkSession, cuts: Cuts) -> DataFrame:
    rows = [(s, float(p), c) for s, p, c in cuts.rows()]
    return literal_frame(spark, rows, "serie string, p double, corte decimal(38,4)")
