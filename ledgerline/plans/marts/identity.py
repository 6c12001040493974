"""Which customer accounts belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_text, phone_digits
from ledgerline.operators.components import checkpointed, component_roots


def customer_identity(customers: DataFrame, max_shared: int = 20) -> DataFrame:
    """Per customer_id: person_id, the smallest id that shared contacts lead to, and the person's accounts.

    Accounts that share a cleaned email or a phone number's digits are one person, and so are chains
    of them. A value that more than ``max_shared`` accounts hold is a placeholder and links nobody.
    Each holder is linked to the smallest one, so a value gives one link an account and not
    one for each pair.
    """
    accounts = customers.select("customer_id").distinct()
    contact = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    held = (customers.select("customer_id", F.inline(F.array(
        contact("email", clean_text("email")), contact("phone", phone_digits(F.col("phone"))))))
        .where("value IS NOT NULL").distinct())
    shared = (held.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("holders"), F.min("customer_id").alias("first"))
              .where(F.col("holders").between(2, max_shared)))
    links = held.join(shared, ["kind", "value"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    persons = component_roots(links).withColumnsRenamed({"node": "customer_id", "root": "person_id"})
    named = checkpointed(accounts.join(persons, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id")), "persons")
    sizes = named.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return named.join(sizes, "person_id").select("customer_id", "person_id", "accounts")
