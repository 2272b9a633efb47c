"""Standard fault names from free-text order descriptions, and the tables that use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.functions import duration_days, normalize_order_class, strip_accents
from haulwise.operators.components import connected_components
from haulwise.operators.indicators import CORRECTIVE, order_spans
from haulwise.operators.keys import sequential_ids
from haulwise.sources.tables import stored

#: Two texts are the same fault within this many edits, and one edit per so many characters.
MOST_EDITS, CHARACTERS_PER_EDIT = 2, 4
#: An order is a return when the same fault came up this many days before it, or fewer.
RETURN_DAYS = 30


def normalise_fault(text: str | Column) -> Column:
    """A description in capitals without accents, with one space for all that isn't a letter."""
    return F.trim(F.regexp_replace(F.upper(strip_accents(text)), r"[^\p{L}]+", " "))


def _edits(length: str | Column) -> Column:
    length = F.col(length) if isinstance(length, str) else length
    return F.least(F.lit(MOST_EDITS), F.floor(length / CHARACTERS_PER_EDIT)).cast("int")


def similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids of texts (``id``, ``text``) within the edits that their lengths allow.

    The shorter text of a pair is cut into one piece more than it allows edits, so one
    piece is in the other text unchanged, moved by no more places than there are edits.
    Texts only meet where such a piece is the same.
    """
    sized = stored(texts.withColumn("n", F.length("text")).where(f"n >= {CHARACTERS_PER_EDIT}"), "sized-texts")
    edits, n, k = F.col("edits"), F.col("length"), F.col("piece")
    begins, ends = F.floor(n * k / (edits + 1)).cast("int"), F.floor(n * (k + 1) / (edits + 1)).cast("int")
    places = range(-MOST_EDITS, MOST_EDITS + 1)

    def piece(shift: Column) -> Column:
        return F.xxhash64("length", "piece", F.substring("text", begins + shift + 1, ends - begins))

    pieces = F.explode(F.sequence(F.lit(0), edits)).alias("piece")
    shorter = sized.select("id", "text", F.col("n").alias("length"), _edits("n").alias("edits"))
    cut = shorter.select("*", pieces).select(F.col("id").alias("a"), piece(F.lit(0)).alias("key"))
    longer = (
        sized.select("id", "text", "n", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("more"))
        .withColumn("length", F.col("n") - F.col("more"))
        .withColumn("edits", _edits("length"))
        .where(f"length >= {CHARACTERS_PER_EDIT} and more <= edits")
        .select("*", pieces)
        .select("*", F.explode(F.array(*map(F.lit, places))).alias("shift"))
        .where(F.abs("shift") <= edits)
        .where(begins + F.col("shift") >= 0)
        .select(F.col("id").alias("b"), piece(F.col("shift")).alias("key"))
        .distinct()
    )
    pairs = cut.join(longer, "key").where("a != b").select("a", "b").distinct()
    a, b = (sized.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"), F.col("n").alias(f"n_{c}")) for c in "ab")
    distance = F.levenshtein("text_a", "text_b", MOST_EDITS)  # -1 beyond
    return (
        pairs.join(a, "a").join(b, "b").where(distance.between(0, _edits(F.least("n_a", "n_b")))).select("a", "b")
    )


def fault_descriptions(orders: DataFrame) -> DataFrame:
    """Each distinct description with the standard name of its fault.

    Spellings that a chain of similar ones connects are one fault, named by the spelling
    that most orders carry.
    """
    raw = orders.where("descripcion is not null").select("descripcion", "orden").distinct()
    texts = stored(
        raw.groupBy("descripcion").agg(F.lit(1)).select("descripcion", normalise_fault("descripcion").alias("normalised")),
        "fault-texts",
    )
    of_orders = raw.join(texts, "descripcion").select("normalised", "orden").distinct()
    counts = of_orders.groupBy("normalised").agg(F.count("*").alias("orders"))
    ids = stored(sequential_ids(counts, "normalised", "id").join(counts, "normalised"), "fault-ids")
    links = stored(similar_texts(ids.select("id", F.col("normalised").alias("text"))), "fault-links")
    faults = stored(
        ids.join(connected_components(links), "id", "left").withColumn("fault", F.coalesce("component", "id")), "faults"
    )
    # Ids follow the code points of the texts.
    named = faults.groupBy("fault").agg(
        F.max_by("normalised", F.struct("orders", -F.col("id"))).alias("falla"), F.count("*").alias("n_variants")
    )
    carried = of_orders.join(faults.select("normalised", "fault"), "normalised").select("fault", "orden").distinct()
    n_orders = carried.groupBy("fault").agg(F.count("*").alias("n_orders"))
    return (
        texts.join(faults.select("normalised", "fault"), "normalised")
        .join(named.join(n_orders, "fault"), "fault")
        .select("descripcion", "normalised", "falla", "n_variants", "n_orders")
    )


def order_faults(current_orders: DataFrame, faults: DataFrame) -> DataFrame:
    """Current orders as facts: ``orden, equipo, fecha, falla, clase, dias_om``."""
    spans = order_spans(current_orders, "orden", "descripcion", normalize_order_class("clase_de_orden").alias("clase"))
    return spans.join(faults.select("descripcion", "falla"), "descripcion", "left").select(
        "orden", "equipo", F.to_date("inicio").alias("fecha"), "falla", "clase", duration_days("inicio", "fin").alias("dias_om")
    )


def recurring_faults(facts: DataFrame) -> DataFrame:
    """Corrective orders per fault, how many came back soon after another, and how long they took.

    ``facts`` has the columns of :func:`order_faults`.  Orders of one day are no returns of each other.
    """
    orders = facts.where((F.col("clase") == CORRECTIVE) & (F.col("equipo") != "") & F.col("fecha").isNotNull() & F.col("falla").isNotNull())
    days = orders.groupBy("falla", "equipo", "fecha").agg(
        F.count("*").alias("orders"),
        F.sum(F.when(F.col("dias_om") >= 0, F.col("dias_om"))).alias("days"),
        F.count_if(F.col("dias_om") >= 0).alias("timed"),
    )
    before = F.lag("fecha").over(Window.partitionBy("falla", "equipo").orderBy("fecha"))
    returns = F.when(F.datediff("fecha", before) <= RETURN_DAYS, F.col("orders")).otherwise(0)
    vehicles = days.withColumn("returns", returns).groupBy("falla", "equipo").agg(
        *(F.sum(c).alias(c) for c in ("orders", "returns", "days", "timed"))
    )
    return vehicles.groupBy("falla").agg(
        F.sum("orders").alias("n_orders"),
        F.count("*").alias("n_vehicles"),
        F.sum("returns").alias("n_returns"),
        F.when(F.sum("timed") > 0, F.sum("days") / F.sum("timed")).alias("mean_days"),
    )
