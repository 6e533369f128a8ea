"""Accounts that belong to one customer, found through shared emails and phones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.operators.components import component_roots
from clickfold.operators.hot_keys import join_per_key


def clean_email(email: Column) -> Column:
    """An email in lower case, without outer white space."""
    return F.regexp_replace(F.lower(email), r"^[\s\x0B]+|[\s\x0B]+$", "")


def email_key(email: Column) -> Column:
    """An email as compared: cleaned; NULL if nothing is left."""
    return F.nullif(clean_email(email), F.lit(""))


def phone_key(phone: Column) -> Column:
    """The digits of a phone number; NULL if it has none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def contacts(user_entity: DataFrame, user_doc: DataFrame) -> DataFrame:
    """Every distinct (user_id, email, phone) that tracked events or user documents show, as compared."""
    seen = user_entity.select("user_id", "email", "phone").union(user_doc.select("id", "email", "phone"))
    return (seen.where("user_id is not null").distinct()
            .select("user_id", email_key(F.col("email")).alias("email"), phone_key(F.col("phone")).alias("phone")).distinct())


def unify_customers(contacts: DataFrame) -> DataFrame:
    """One row per account: user_id, customer_id and the number of accounts of that customer.

    Accounts are one customer's if they ever shared an email or a phone, directly or over other
    accounts. customer_id is the smallest user_id of the group by code point. Accounts
    are linked to their emails and phones, not to each other, so a phone shared by thousands
    of accounts gives thousands of links and not millions.
    """
    # The prefixes keep accounts, emails and phones apart, and sort accounts first.
    account = F.concat(F.lit("a"), "user_id")
    links = None
    for prefix, column in (("e", "email"), ("p", "phone")):
        part = contacts.where(F.col(column).isNotNull()).select(account.alias("a"), F.concat(F.lit(prefix), column).alias("b"))
        links = part if links is None else links.union(part)
    roots = (component_roots(links).where("startswith(node, 'a')")
             .select(F.expr("substr(node, 2)").alias("user_id"), F.expr("substr(root, 2)").alias("root")))
    accounts = (contacts.select("user_id").distinct().join(roots, "user_id", "left")
                .select("user_id", F.coalesce("root", "user_id").alias("customer_id")).checkpoint())
    sizes = accounts.groupBy("customer_id").agg(F.count("*").alias("accounts")).withColumn("held", F.col("accounts"))
    return join_per_key(accounts, sizes, "customer_id", "held", accounts.count()).select("user_id", "customer_id", "accounts")
