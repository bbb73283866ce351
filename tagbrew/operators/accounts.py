"""Persons behind member accounts: accounts that share a phone number or an open id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagbrew.functions.graph import components
from tagbrew.sources.tables import missing_text


def phone_digits(phone: Column | str) -> Column:
    """The digits of a phone number without a leading ``+86``; NULL if there are none."""
    digits = F.regexp_replace(F.regexp_replace(phone, r"^\s*\+86", ""), "[^0-9]", "")
    return F.nullif(digits, F.lit(""))


def linked_accounts(member: DataFrame) -> DataFrame:
    """Each member's person: ``member_id``, ``person_id`` (the smallest id of the person's accounts), ``accounts``.

    Accounts with the same phone number or open id belong to one person, and so do accounts
    linked through others. Each shared phone or id ties its accounts to the smallest of them, so
    the number of links grows with the accounts and not with their pairs. Missing phones and
    ids link nothing.
    """
    open_id = F.when(~missing_text("mp_open_id") & F.col("mp_open_id").rlike(r"\S"), F.col("mp_open_id"))
    contacts = member.select("id", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), phone_digits("phone").alias("value")),
        F.struct(F.lit("open id").alias("kind"), open_id.alias("value")),
    )).alias("contact")).select("id", "contact.*").where(F.col("value").isNotNull())
    shared = contacts.groupBy("kind", "value").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("last > b")
    links = contacts.join(shared, ["kind", "value"]).select(F.col("id").alias("a"), "b")
    persons = components(links)
    sizes = persons.groupBy("root").agg(F.count(F.lit(1)).alias("accounts"))
    linked = persons.join(sizes, "root").select(F.col("node").alias("member_id"), F.col("root").alias("person_id"), "accounts")
    return member.select(F.col("id").alias("member_id")).join(linked, "member_id", "left").select(
        "member_id", F.coalesce("person_id", "member_id").alias("person_id"),
        F.coalesce("accounts", F.lit(1).cast("long")).alias("accounts"),
    )
