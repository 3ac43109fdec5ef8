"""Customer and demand analytics over the warehouse.

* RFM segments and churn propensity per customer (business key), from the
  fact's analysable sales joined to the customer versions.
* A seasonal-average demand forecast per product and category.
* Robust anomaly flags for daily revenue and for single feed sales.
* Masking of personal fields for non-production copies.
* Identity resolution: customer keys that share a tax ID or an e-mail belong
  to one person; groups are the connected components of the key-identifier
  graph, found by label propagation (no pairwise expansion of groups).

Everything is grouped aggregation and joins; per-group quantiles use Spark's
``percentile_approx`` sketch (constant memory per group), global cut points
use the exact bracketed quantiles of :mod:`armazem.operators.quantiles`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.expressions import key_to_date
from armazem.model import CALENDAR_END, CALENDAR_START, SUM_MONEY
from armazem.operators.components import connected_components
from armazem.operators.enrich import written
from armazem.operators.lookups import lookup
from armazem.operators.quantiles import exact_quantiles

RFM_PROBS = (0.2, 0.4, 0.6, 0.8)


def customer_sales(fact: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Analysable sales with the customer's business key and the sale day."""
    day = key_to_date(F.col("data_sk"))
    sales = fact.where(F.col("vl_total").isNotNull()).select(
        "fato_id", "cliente_sk", "qtde", "vl_total",
        F.when(day.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)), day).alias("dia"))
    keys = dim_cliente.select("cliente_sk", "cod_cliente")
    return sales.join(lookup(keys), "cliente_sk", "inner").where(F.col("dia").isNotNull())


def customer_activity(sales: DataFrame) -> DataFrame:
    """Per customer: first and last purchase day, purchase days, sales, revenue."""
    return sales.groupBy("cod_cliente").agg(
        F.min("dia").alias("primeira_compra"), F.max("dia").alias("ultima_compra"),
        F.count_distinct("dia").alias("dias_com_compra"),
        F.count(F.lit(1)).alias("frequencia"),
        F.sum("vl_total").cast(SUM_MONEY).alias("valor"))


def _score(value: Column, cuts: list[float | None], higher_is_better: bool = True) -> Column:
    """1..5 by the quintile cuts; 5 is best."""
    score = F.lit(1)
    for cut in cuts:
        if cut is not None:
            score = score + F.when(value > F.lit(cut), 1).otherwise(0)
    return score if higher_is_better else F.lit(6) - score


def rfm_segments(sales: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) and a named segment.

    ``as_of`` defaults to the day after the last sale. Scores use exact
    quintiles over all customers; recency scores high when recent. The quintiles take many
    passes, so they read a written table of the customers instead of all sales each time.
    """
    activity = customer_activity(sales).select("cod_cliente", "ultima_compra", "frequencia", "valor")
    measured = written(activity, "customer-activity")
    if as_of is None:
        last = measured.agg(F.max("ultima_compra")).first()[0]
        as_of = (last or dt.date.today()) + dt.timedelta(days=1)
    recency = F.datediff(F.lit(as_of.isoformat()).cast("date"), F.col("ultima_compra"))
    activity = activity.withColumn("recencia_dias", recency)
    r_cuts = exact_quantiles(measured.withColumn("recencia_dias", recency), "recencia_dias", RFM_PROBS)
    f_cuts = exact_quantiles(measured, "frequencia", RFM_PROBS)
    m_cuts = exact_quantiles(measured, "valor", RFM_PROBS)
    scored = activity.select(
        "cod_cliente", "ultima_compra", "recencia_dias", "frequencia", "valor",
        _score(F.col("recencia_dias"), r_cuts, higher_is_better=False).alias("r"),
        _score(F.col("frequencia"), f_cuts).alias("f"),
        _score(F.col("valor"), m_cuts).alias("m"))
    r, f, m = F.col("r"), F.col("f"), F.col("m")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "Campeões")
               .when((r >= 3) & (f >= 3), "Leais")
               .when((r >= 4) & (f <= 2), "Novos ou promissores")
               .when((r <= 2) & (f >= 3), "Em risco")
               .when((r <= 2) & (f <= 2), "Perdidos")
               .otherwise("Precisam de atenção"))
    return scored.withColumn("segmento", segment)


def churn_propensity(sales: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Probability-like score that a customer has stopped buying.

    A customer buying at a steady rate (one purchase day every ``gap`` days on
    average) would go ``recency`` days without buying with probability
    ``exp(-recency / gap)``; the score is one minus that. Customers with one
    purchase day take the median gap of all customers.
    """
    activity = customer_activity(sales)
    if as_of is None:
        last = sales.agg(F.max("dia")).first()[0]
        as_of = (last or dt.date.today()) + dt.timedelta(days=1)
    span = F.datediff(F.col("ultima_compra"), F.col("primeira_compra"))
    gap = F.when(F.col("dias_com_compra") > 1,
                 span.cast("double") / (F.col("dias_com_compra") - 1))
    activity = activity.withColumn("intervalo_medio_dias", gap).withColumn(
        "recencia_dias", F.datediff(F.lit(as_of.isoformat()).cast("date"), F.col("ultima_compra")))
    median_gap = exact_quantiles(activity, "intervalo_medio_dias", (0.5,))[0] or 30.0
    used_gap = F.greatest(F.coalesce(F.col("intervalo_medio_dias"), F.lit(median_gap)), F.lit(1.0))
    score = F.lit(1.0) - F.exp(-F.col("recencia_dias").cast("double") / used_gap)
    risk = (F.when(F.col("propensao_churn") >= 0.8, "Alto")
            .when(F.col("propensao_churn") >= 0.5, "Médio").otherwise("Baixo"))
    return (activity.withColumn("propensao_churn", F.round(score, 4))
            .withColumn("risco", risk)
            .select("cod_cliente", "frequencia", "dias_com_compra", "ultima_compra",
                    "recencia_dias", "intervalo_medio_dias", "propensao_churn", "risco"))


def demand_forecast(fact: DataFrame, dim_produto: DataFrame, horizon: int = 7,
                    weeks: int = 4) -> DataFrame:
    """Seasonal-average forecast of daily quantity per product and per category.

    For each of the next ``horizon`` days after the last sale day, the forecast
    is the mean quantity sold on the same weekday over the last ``weeks``
    weeks (days without sales count as zero). Categories are those of the
    products' current versions; a category's forecast is the sum of its products'.
    """
    day = key_to_date(F.col("data_sk"))
    sales = fact.where(F.col("vl_total").isNotNull()).select(
        "produto_sk", "qtde",
        F.when(day.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)), day).alias("dia")) \
        .where(F.col("dia").isNotNull())
    products = dim_produto.select("produto_sk", "cod_produto")
    current = dim_produto.where(F.col("ativo")).select("cod_produto", "categoria")
    last = sales.agg(F.max("dia")).first()[0]
    if last is None:
        return sales.sparkSession.range(0).select(
            F.lit(None).cast("string").alias("nivel"), F.lit(None).cast("bigint").alias("cod_produto"),
            F.lit(None).cast("string").alias("categoria"), F.lit(None).cast("date").alias("data_prevista"),
            F.lit(None).cast("double").alias("quantidade_prevista"))
    start = last - dt.timedelta(days=7 * weeks - 1)
    window = sales.where(F.col("dia") >= F.lit(start.isoformat()).cast("date")) \
        .join(products, "produto_sk", "inner")
    by_weekday = window.groupBy("cod_produto", F.dayofweek("dia").alias("dow")).agg(
        (F.sum("qtde") / F.lit(float(weeks))).alias("media"))
    offsets = F.sequence(F.lit(1), F.lit(horizon))
    future = (products.select("cod_produto").distinct()
              .select("cod_produto", F.explode(offsets).alias("h"))
              .withColumn("data_prevista", F.date_add(F.lit(last.isoformat()).cast("date"),
                                                      F.col("h")))
              .withColumn("dow", F.dayofweek("data_prevista")))
    per_product = (future.join(by_weekday, ["cod_produto", "dow"], "left")
                   .join(current, "cod_produto", "left")
                   .select(F.lit("produto").alias("nivel"), "cod_produto", "categoria",
                           "data_prevista",
                           F.coalesce(F.col("media"), F.lit(0.0)).alias("quantidade_prevista")))
    per_category = (per_product.groupBy("categoria", "data_prevista")
                    .agg(F.sum("quantidade_prevista").alias("quantidade_prevista"))
                    .select(F.lit("categoria").alias("nivel"),
                            F.lit(None).cast("bigint").alias("cod_produto"), "categoria",
                            "data_prevista", "quantidade_prevista"))
    return per_product.unionByName(per_category)


def robust_z(value: Column, median: Column, mad: Column) -> Column:
    """(value - median) / (1.4826 * MAD).

    Where over half of all values are equal the MAD is 0; a tenth of the median
    then takes the place of the deviation.
    """
    scale = F.when(mad > 0, mad * F.lit(1.4826)).otherwise(F.abs(median) / F.lit(10.0))
    return F.when(scale > 0, (value - median) / scale)


def daily_revenue_anomalies(fact: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Days whose revenue lies far from the median day (robust z-score)."""
    day = key_to_date(F.col("data_sk"))
    daily = (fact.where(F.col("vl_total").isNotNull())
             .select(F.when(day.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)), day)
                     .alias("dia"), F.col("vl_total").cast("double").alias("v"))
             .where(F.col("dia").isNotNull())
             .groupBy("dia").agg(F.sum("v").alias("valor")))
    med = exact_quantiles(daily, "valor", (0.5,))[0]
    if med is None:
        med = 0.0
    deviation = daily.select(F.abs(F.col("valor") - F.lit(med)).alias("d"))
    mad = exact_quantiles(deviation, "d", (0.5,))[0] or 0.0
    z = robust_z(F.col("valor"), F.lit(med), F.lit(mad))
    return (daily.withColumn("desvio", z)
            .where(F.abs(F.col("desvio")) > threshold)
            .select(F.lit("DIA").alias("tipo"), F.col("dia").cast("string").alias("chave"),
                    "valor", F.lit(med).alias("referencia"), "desvio",
                    F.when(F.col("desvio") > 0, "receita acima do normal")
                    .otherwise("receita abaixo do normal").alias("motivo")))


def sale_anomalies(feed: DataFrame, threshold: float = 5.0, accuracy: int = 10_000) -> DataFrame:
    """Feed sales with a non-positive quantity or price, or a price far from its product's.

    Product medians and MADs come from per-product ``percentile_approx``
    sketches, which merge partial results, so a best-selling product costs no
    more memory than any other.
    """
    sales = feed.select("cod_venda", "cod_produto", "qtde",
                        F.col("valor_unitario").cast("double").alias("preco")).distinct()
    med = sales.where(F.col("preco") > 0).groupBy("cod_produto").agg(
        F.percentile_approx("preco", 0.5, accuracy).alias("mediana"))
    dev = sales.where(F.col("preco") > 0).join(med, "cod_produto").groupBy("cod_produto").agg(
        F.percentile_approx(F.abs(F.col("preco") - F.col("mediana")), 0.5, accuracy).alias("mad"))
    joined = sales.join(med, "cod_produto", "left").join(dev, "cod_produto", "left")
    z = robust_z(F.col("preco"), F.col("mediana"), F.col("mad"))
    reason = (F.when(F.col("qtde").isNull() | (F.col("qtde") <= 0), "quantidade não positiva")
              .when(F.col("preco").isNull() | (F.col("preco") <= 0), "preço não positivo")
              .when(F.abs(z) > threshold, "preço fora do padrão do produto"))
    return (joined.withColumn("motivo", reason).where(F.col("motivo").isNotNull())
            .select(F.lit("VENDA").alias("tipo"), F.col("cod_venda").cast("string").alias("chave"),
                    F.col("preco").alias("valor"), F.col("mediana").alias("referencia"),
                    z.alias("desvio"), "motivo"))


# --- personal data ------------------------------------------------------------------------

def mask_name(name: Column) -> Column:
    """Each word reduced to its first letter followed by '***'."""
    words = F.split(F.trim(name), r"\s+")
    masked = F.transform(words, lambda w: F.concat(F.substring(w, 1, 1), F.lit("***")))
    return F.when(F.trim(name) != "", F.array_join(masked, " ")).otherwise(name)


def mask_tax_id(tax_id: Column, keep: int = 2) -> Column:
    """Digits replaced by '*' except the last ``keep`` digits."""
    digits = F.regexp_replace(tax_id, r"[^0-9]", "")
    n = F.length(digits)
    return F.when(n > keep, F.concat(F.repeat(F.lit("*"), n - keep), F.substring(digits, -keep, keep))) \
        .otherwise(F.when(tax_id.isNotNull(), F.repeat(F.lit("*"), n)))


def mask_email(email: Column) -> Column:
    """First letter of the mailbox, '***', and the domain."""
    clean = F.lower(F.trim(email))
    at = F.instr(clean, "@")
    domain = F.substring_index(clean, "@", -1)
    return F.when(at > 1, F.concat(F.substring(clean, 1, 1), F.lit("***@"), domain)) \
        .otherwise(F.when(email.isNotNull(), F.lit("***")))


def pseudonym(value: Column, salt: str) -> Column:
    """A salted SHA-256 of a value: joins copies without revealing the value."""
    return F.when(value.isNotNull(), F.sha2(F.concat(F.lit(salt), value.cast("string")), 256))


def masked_customers(dim_cliente: DataFrame, feed_cliente: DataFrame,
                     salt: str | None = None) -> DataFrame:
    """Customer rows of the dimension and the feed with personal fields masked.

    Names, tax IDs and e-mails are masked; birth dates keep only the year; a
    digest of the tax-ID digits lets masked copies still be matched, but only when the
    caller gives a secret ``salt``: without one, all tax IDs could be tried.
    """
    def masked(df: DataFrame, table: str) -> DataFrame:
        cpf_digits = F.regexp_replace(F.col("cpf"), r"[^0-9]", "")
        return df.select(
            F.lit(table).alias("tabela"), F.col("cod_cliente"),
            mask_name(F.col("nome")).alias("nome"), mask_tax_id(F.col("cpf")).alias("cpf"),
            mask_email(F.col("email")).alias("email"),
            F.year("dt_nascimento").cast("smallint").alias("ano_nascimento"),
            *([pseudonym(F.when(cpf_digits != "", cpf_digits), salt).alias("cpf_pseudonimo")]
              if salt else []))
    return masked(dim_cliente, "dim_cliente").unionByName(masked(feed_cliente, "feed_cliente"))


# --- identity resolution ------------------------------------------------------------------

def identity_edges(dim_cliente: DataFrame, feed_cliente: DataFrame) -> DataFrame:
    """(cod_cliente, identificador) for every normalised tax ID and e-mail seen."""
    def ids(df: DataFrame) -> DataFrame:
        cpf = F.regexp_replace(F.col("cpf"), r"[^0-9]", "")
        email = F.lower(F.trim(F.col("email")))
        return df.select("cod_cliente", F.array(
            F.when(F.length(cpf) == 11, F.concat(F.lit("cpf:"), cpf)),
            F.when(email.contains("@"), F.concat(F.lit("email:"), email))).alias("ids"))
    both = ids(dim_cliente).unionByName(ids(feed_cliente))
    return (both.select("cod_cliente", F.explode("ids").alias("identificador"))
            .where(F.col("identificador").isNotNull()).distinct())


def resolve_identities(spark: SparkSession, dim_cliente: DataFrame,
                       feed_cliente: DataFrame) -> DataFrame:
    """Group customer keys linked by a shared tax ID or e-mail, over any number of steps.

    Each identifier links its keys to the smallest of them, so one shared by very
    many keys makes one edge a key; people are the connected components.
    """
    seen = identity_edges(dim_cliente, feed_cliente)
    firsts = seen.groupBy("identificador").agg(F.min("cod_cliente").alias("primeiro"))
    people = connected_components(
        seen.join(firsts, "identificador").select("cod_cliente", "primeiro").distinct())
    keys = dim_cliente.select("cod_cliente").unionByName(feed_cliente.select("cod_cliente")) \
        .distinct()
    labels = keys.join(people, F.col("cod_cliente") == F.col("node"), "left").select(
        "cod_cliente", F.coalesce("component", "cod_cliente").alias("id_pessoa"))
    sizes = labels.groupBy("id_pessoa").agg(F.count(F.lit(1)).alias("chaves_no_grupo"))
    return labels.join(sizes, "id_pessoa").select("cod_cliente", "id_pessoa", "chaves_no_grupo")
